-- The six series over all history.
SELECT source, metric, bucket, $metric_value AS value
FROM $app_events JOIN $series_names USING (source)
WHERE time IS NOT NULL
GROUP BY source, metric, bucket
