WITH active AS (SELECT DISTINCT source, user_id, CAST(date_trunc('week', day) AS DATE) AS week FROM $user_events),
this_week AS (SELECT *, week = min(week) OVER (PARTITION BY source, user_id) AS is_new FROM active),
week_before AS (SELECT source, user_id, week + 7 AS week, true AS was_active FROM active)
SELECT source, week, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned_users,
       count(*) FILTER (is_new IS NULL) AS lost_users
FROM this_week FULL JOIN week_before USING (source, user_id, week)
GROUP BY source, week
HAVING active_users > 0
