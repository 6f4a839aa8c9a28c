WITH runs AS (
    SELECT attempt_id, started_at, time_bucket(INTERVAL 15 MINUTE, started_at) AS until
    FROM $attempts
    WHERE job = 'alert_run' AND outcome = 'success'
), counts AS (
    SELECT attempt_id, until, source, bucket, count(DISTINCT user_id) AS users, count(user_id) AS sent,
           count(user_id) FILTER (action = 'view') AS views, count(user_id) FILTER (action = 'like') AS likes
    FROM (SELECT *, unnest(range(until - INTERVAL 24 HOUR, until, INTERVAL 15 MINUTE)) AS bucket FROM runs)
    JOIN $app_events USING (bucket)
    WHERE arrived_at < started_at
    GROUP BY attempt_id, until, source, bucket
), series AS (
    SELECT *, CASE metric WHEN 'active_users' THEN users WHEN 'messages_sent' THEN sent WHEN 'views' THEN views
                          WHEN 'likes' THEN likes ELSE round_even(likes / nullif(views, 0) * 1000, 0) / 1000 END AS value
    FROM counts JOIN $series_names USING (source)
), verdicts AS (
    SELECT attempt_id, until, source, metric, max(bucket) AS bucket, arg_max_null(value, bucket) AS value,
           avg(value) AS mean, stddev_samp(value) AS std
    FROM series
    GROUP BY attempt_id, until, source, metric
)
SELECT attempt_id, source, metric, bucket, value, mean, bucket + INTERVAL 15 MINUTE < until AS is_stale
FROM verdicts
WHERE $sigma_score > 3
