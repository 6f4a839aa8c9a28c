SELECT user_id, min(day) AS start_day, max(day) AS last_day, count(*) AS events,
       min($daily_delivery) AS first_delivery, max($daily_delivery) AS last_delivery
FROM $feed_events
WHERE user_id IS NOT NULL
GROUP BY user_id
