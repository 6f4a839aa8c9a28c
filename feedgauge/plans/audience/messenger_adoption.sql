WITH delays AS (
    SELECT start_day, min(day) - start_day AS delay
    FROM $first_seen_day LEFT JOIN $message_events USING (user_id)
    GROUP BY user_id, start_day
)
SELECT start_day, count(*) AS users, count(*) FILTER (delay < 0) AS sent_before,
       count(*) FILTER (delay BETWEEN 0 AND 6) AS sent_in_week, count(*) FILTER (delay > 6) AS sent_later,
       count(*) - count(delay) AS never_sent, avg(delay) FILTER (delay >= 0) AS mean_delay_days
FROM delays
GROUP BY start_day
