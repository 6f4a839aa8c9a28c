WITH delivered AS (
    SELECT source, bucket, CAST(CASE WHEN arrived_at < TIMESTAMP '2024-01-16 10:15:00' THEN 1
                                     WHEN arrived_at < TIMESTAMP '2024-01-16 10:30:00' THEN 2
                                     WHEN arrived_at < TIMESTAMP '2024-01-16 10:45:00' THEN 3
                                     ELSE 4 END AS BIGINT) AS delivery
    FROM $app_events
)
SELECT *
FROM $alert_series
JOIN (
    SELECT source, bucket, min(delivery) AS first_delivery, max(delivery) AS last_delivery
    FROM delivered
    GROUP BY source, bucket
) USING (source, bucket)
