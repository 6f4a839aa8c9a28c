-- The events that have a time and a user.
SELECT * FROM $app_events WHERE time IS NOT NULL AND user_id IS NOT NULL
