SELECT user_id, min(day) AS start_day FROM $feed_events WHERE user_id IS NOT NULL GROUP BY user_id
