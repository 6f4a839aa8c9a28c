WITH tested AS (
    SELECT *, avg(value) OVER baseline AS mean, stddev_samp(value) OVER baseline AS std
    FROM alert_rules JOIN $alert_series USING (source, metric)
    WHERE coalesce(sigmas, 3) > 0 AND isfinite(coalesce(sigmas, 3)) AND coalesce(baseline_hours, 24) > 0
    WINDOW baseline AS (
        PARTITION BY rule_id ORDER BY epoch(bucket) RANGE coalesce(baseline_hours, 24) * 3600.0 - 1 PRECEDING
    )
)
SELECT rule_id, bucket, value, mean, channel, dashboard_url FROM tested WHERE $sigma_score > coalesce(sigmas, 3)
