SELECT day, count(*) FILTER (sources = ['feed']) AS feed_only,
       count(*) FILTER (sources = ['messenger']) AS messenger_only,
       count(*) FILTER (len(sources) = 2) AS both_services, count(*) AS app_users
FROM (SELECT day, list(DISTINCT source) AS sources FROM $user_events GROUP BY day, user_id)
GROUP BY day
