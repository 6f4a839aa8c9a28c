-- The messenger's events that have a time.
SELECT * FROM $app_events WHERE source = 'messenger' AND time IS NOT NULL
