SELECT bucket, count(DISTINCT user_id) AS active_users, count(user_id) AS messages_sent
FROM $message_events
WHERE time >= TIMESTAMP '2024-01-15 10:45:00' AND time < TIMESTAMP '2024-01-16 10:45:00'
GROUP BY bucket
ORDER BY bucket
