WITH sliced AS (
    SELECT source, metric, bucket, dimension, slice, $metric_value AS value
    FROM (SELECT *, unnest(['platform', 'country']) AS dimension, unnest([platform, country]) AS slice FROM $app_events)
    JOIN $series_names USING (source)
    WHERE metric <> 'ctr'
    GROUP BY source, metric, bucket, dimension, slice
), compared AS (
    SELECT a.source, a.metric, a.bucket, dimension, slice,
           CAST(coalesce(sum(s.value) FILTER (s.bucket = a.bucket), 0) AS BIGINT) AS value,
           sum(s.value) / a.n AS baseline, a.value - a.mean AS whole
    FROM $rolling_anomalies a
    JOIN sliced s ON s.source = a.source AND s.metric = a.metric
                 AND s.bucket BETWEEN a.bucket - INTERVAL 1425 MINUTE AND a.bucket
    WHERE is_anomaly
    GROUP BY a.source, a.metric, a.bucket, dimension, slice, a.n, whole
)
SELECT * EXCLUDE (whole), (value - baseline) / whole AS share FROM compared
