SELECT DISTINCT user_id, day, start_day, day - start_day AS day_n
FROM $feed_events JOIN $first_seen_day USING (user_id)
