WITH runs AS (SELECT * FROM $attempts WHERE job = 'alert_run')
SELECT bucket + INTERVAL 15 MINUTE AS slot, source, metric, bucket, value, mean
FROM $rolling_anomalies
WHERE is_anomaly
  AND slot BETWEEN (SELECT min(scheduled_at) FROM runs) AND (SELECT max(scheduled_at) FROM runs)
  AND slot NOT IN (SELECT scheduled_at FROM runs WHERE outcome = 'success')
