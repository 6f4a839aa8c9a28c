-- The finished buckets of the 24 hours before the default run time.
SELECT * FROM $alert_series WHERE bucket >= TIMESTAMP '2024-01-15 10:45:00' AND bucket < TIMESTAMP '2024-01-16 10:45:00'
