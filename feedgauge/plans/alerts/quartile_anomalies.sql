SELECT *, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper,
       q1 <> q3 AND (value < lower OR value > upper) AS is_anomaly
FROM (
    SELECT *, count(*) OVER baseline AS n, quantile_cont(value, 0.25) OVER baseline AS q1,
           quantile_cont(value, 0.75) OVER baseline AS q3
    FROM $count_series
    WINDOW baseline AS (PARTITION BY source, metric ORDER BY bucket RANGE INTERVAL 1425 MINUTE PRECEDING)
)
