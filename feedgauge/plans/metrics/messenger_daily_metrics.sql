SELECT CAST(day AS VARCHAR) AS date, messages_sent, message_senders, message_receivers
FROM $messenger_by_day
WHERE day BETWEEN DATE '2024-01-09' AND DATE '2024-01-15'
ORDER BY date
