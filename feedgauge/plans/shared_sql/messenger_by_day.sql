-- The messenger's daily metrics over all history.
SELECT day, count(user_id) AS messages_sent, count(DISTINCT user_id) AS message_senders,
       count(DISTINCT receiver_id) AS message_receivers
FROM $message_events
GROUP BY day
