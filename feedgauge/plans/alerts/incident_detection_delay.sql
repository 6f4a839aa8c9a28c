WITH alerts AS (
    SELECT 'sigma' AS detector, source, bucket FROM $rolling_anomalies WHERE is_anomaly
    UNION ALL
    SELECT 'quartile', source, bucket FROM $quartile_anomalies WHERE is_anomaly
), incidents AS (
    SELECT incident_id, unnest(['sigma', 'quartile']) AS detector, source,
           make_timestamp(epoch_us(started_at)) AS since, make_timestamp(epoch_us(ended_at)) AS until
    FROM incident_labels
    WHERE source IN ('feed', 'messenger') AND ended_at > started_at
)
SELECT incident_id, i.detector, i.source, since AS started_at, min(bucket) + INTERVAL 15 MINUTE AS alerted_at,
       date_diff('microsecond', since, alerted_at) / 60e6 AS delay_minutes
FROM incidents i
LEFT JOIN alerts a ON a.detector = i.detector AND a.source = i.source
                  AND bucket < until AND bucket + INTERVAL 15 MINUTE > since
GROUP BY incident_id, i.detector, i.source, since
