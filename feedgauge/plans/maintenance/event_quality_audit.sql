SELECT source, CAST(arrived_at AS DATE) AS arrival_day, count(*) AS total_rows,
       count(*) - count(user_id) AS null_user, count(*) - count(time) AS null_time,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM app_users)) AS unknown_user,
       count(*) FILTER (CASE source WHEN 'feed' THEN action IS NULL OR action NOT IN ('view', 'like')
                                    ELSE receiver_id IS NULL OR receiver_id = user_id END) AS odd_rows,
       count(*) FILTER (time > arrived_at) AS future_rows,
       count(*) FILTER (arrived_at >= bucket + INTERVAL 15 MINUTE) AS late_rows,
       count(*) - count(DISTINCT (user_id, action, receiver_id, time, arrived_at)) AS repeated_rows
FROM $app_events
GROUP BY source, arrival_day
