SELECT source, day, count(*) AS events, count(DISTINCT user_id) AS users, min(time) AS first_time,
       max(time) AS last_time, max($daily_delivery) AS last_delivery
FROM $app_events
WHERE time IS NOT NULL
GROUP BY source, day
