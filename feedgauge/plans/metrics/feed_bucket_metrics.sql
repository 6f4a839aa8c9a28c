SELECT bucket, count(DISTINCT user_id) AS active_users, count(user_id) FILTER (action = 'like') AS likes,
       count(user_id) FILTER (action = 'view') AS views, round_even(likes / nullif(views, 0) * 1000, 0) / 1000 AS ctr
FROM $feed_events
WHERE time >= TIMESTAMP '2024-01-15 10:45:00' AND time < TIMESTAMP '2024-01-16 10:45:00'
GROUP BY bucket
ORDER BY bucket
