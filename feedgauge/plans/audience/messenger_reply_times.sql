WITH sent AS (SELECT * FROM $message_events WHERE user_id <> receiver_id),
waits AS (
    SELECT m.day, (epoch_us(r.time) - epoch_us(m.time)) / 1e6 AS wait
    FROM sent m ASOF LEFT JOIN sent r ON r.user_id = m.receiver_id AND r.receiver_id = m.user_id AND m.time < r.time
)
SELECT day, count(*) AS messages, count(*) FILTER (wait <= 86400) AS answered, answered / messages AS reply_rate,
       quantile_cont(wait, 0.5) FILTER (wait <= 86400) AS median_wait,
       quantile_cont(wait, 0.9) FILTER (wait <= 86400) AS p90_wait
FROM waits
GROUP BY day
