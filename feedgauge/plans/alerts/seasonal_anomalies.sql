WITH grid AS (
    SELECT *, unnest(range(TIMESTAMP '2023-12-05', TIMESTAMP '2024-01-16', INTERVAL 15 MINUTE)) AS bucket
    FROM $series_names
    WHERE metric <> 'ctr'
), series AS (
    SELECT source, metric, bucket, coalesce(value, 0) AS value
    FROM grid LEFT JOIN $count_series USING (source, metric, bucket)
), compared AS (
    SELECT *, lag(value, 1) OVER same_time AS day_ago, lag(value, 7) OVER same_time AS week_ago,
           avg(value) OVER same_time AS mean, stddev_samp(value) OVER same_time AS std
    FROM series
    WINDOW same_time AS (
        PARTITION BY source, metric, CAST(bucket AS TIME) ORDER BY bucket ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, $sigma_score > 3 AS is_anomaly FROM compared WHERE bucket >= TIMESTAMP '2023-12-19'
