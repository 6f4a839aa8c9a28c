WITH marked AS (
    SELECT *, bucket > lag(bucket) OVER (PARTITION BY source ORDER BY bucket) + INTERVAL 15 MINUTE AS after_gap
    FROM $rolling_anomalies
    WHERE is_anomaly
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY source ORDER BY bucket) AS episode FROM marked
)
SELECT source, min(bucket) AS started_at, max(bucket) + INTERVAL 15 MINUTE AS ended_at, count(*) AS alerts,
       string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics
FROM numbered
GROUP BY source, episode
