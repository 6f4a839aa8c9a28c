SELECT start_day, day, count(DISTINCT user_id) AS users
FROM $feed_events JOIN $first_seen_day USING (user_id)
WHERE time < TIMESTAMP '2024-01-16 10:59:00' AND start_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-15'
GROUP BY start_day, day
ORDER BY start_day, day
