-- The five count series over all history.
SELECT source, metric, bucket, CAST(value AS BIGINT) AS value FROM $alert_series WHERE metric <> 'ctr'
