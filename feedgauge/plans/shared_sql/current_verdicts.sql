-- The verdict on the newest bucket of each series at the default run time.
SELECT *, mean - 3 * std AS lower, mean + 3 * std AS upper,
       round_even((value - mean) / nullif(mean, 0) * 100 * 100, 0) / 100 + 0.0 AS deviation_pct,
       $sigma_score > 3 AS is_anomaly, bucket < TIMESTAMP '2024-01-16 10:30:00' AS is_stale
FROM (
    SELECT source, metric, max(bucket) AS bucket, arg_max_null(value, bucket) AS value,
           count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std
    FROM $recent_series
    GROUP BY source, metric
)
