WITH settings AS (
    SELECT *, unnest(CAST([6, 24, 168] AS BIGINT[])) AS baseline_hours
    FROM (SELECT *, unnest(CAST([2.5, 3, 4] AS DOUBLE[])) AS sigmas FROM (VALUES ('feed'), ('messenger')) s(source))
), tested AS (
    SELECT *, avg(value) OVER baseline AS mean, stddev_samp(value) OVER baseline AS std
    FROM settings JOIN $alert_series USING (source)
    WINDOW baseline AS (
        PARTITION BY source, metric, sigmas, baseline_hours ORDER BY epoch(bucket)
        RANGE baseline_hours * 3600 - 1 PRECEDING
    )
), alerts AS (
    SELECT * FROM tested WHERE $sigma_score > sigmas
), incidents AS (
    SELECT incident_id, source AS labelled, epoch_us(started_at) AS since, epoch_us(ended_at) AS until
    FROM incident_labels
    WHERE ended_at > started_at
)
SELECT source, sigmas, baseline_hours, count(DISTINCT bucket) AS alerted,
       count(DISTINCT bucket) FILTER (incident_id IS NOT NULL) AS confirmed,
       (SELECT count(*) FROM incidents WHERE labelled = source) AS incidents, count(DISTINCT incident_id) AS caught
FROM settings
LEFT JOIN alerts USING (source, sigmas, baseline_hours)
LEFT JOIN incidents ON labelled = source AND since < epoch_us(bucket + INTERVAL 15 MINUTE) AND until > epoch_us(bucket)
GROUP BY source, sigmas, baseline_hours
