SELECT *, $sigma_score > 3 AS is_anomaly
FROM (
    SELECT *, count(value) OVER baseline AS n, avg(value) OVER baseline AS mean, stddev_samp(value) OVER baseline AS std
    FROM $alert_series
    WINDOW baseline AS (PARTITION BY source, metric ORDER BY bucket RANGE INTERVAL 1425 MINUTE PRECEDING)
)
