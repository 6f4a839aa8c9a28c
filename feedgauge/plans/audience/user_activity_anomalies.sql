WITH days AS (
    SELECT source, user_id, day, count(*) AS value, avg(count(*)) OVER account AS mean,
           stddev_samp(count(*)) OVER account AS std
    FROM $user_events
    GROUP BY source, user_id, day
    WINDOW account AS (PARTITION BY source, user_id)
)
SELECT source, user_id, count(*) AS active_days, min(mean) AS mean, min(std) AS std, max(value) AS peak,
       first(day ORDER BY value DESC, day) AS peak_day, count(*) FILTER ($sigma_score > 3) AS anomalous_days
FROM days
GROUP BY source, user_id
