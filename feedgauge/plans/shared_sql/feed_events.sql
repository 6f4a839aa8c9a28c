-- The feed's events that have a time.
SELECT * FROM $app_events WHERE source = 'feed' AND time IS NOT NULL
