WITH chances AS (SELECT user_id, start_day, unnest(range(16)) AS day_n FROM $first_seen_day)
SELECT coalesce(origin, 'unknown') AS origin, day_n, count(*) AS eligible, count(day) AS retained,
       retained / eligible AS retention
FROM chances
LEFT JOIN $distinct_user_days USING (user_id, start_day, day_n)
LEFT JOIN app_users USING (user_id)
WHERE day_n < DATE '2024-01-16' - start_day
GROUP BY 1, 2
