WITH cells AS (
    SELECT start_week, (day - start_week) // 7 AS week_n, count(DISTINCT user_id) AS users
    FROM (SELECT *, CAST(date_trunc('week', start_day) AS DATE) AS start_week FROM $distinct_user_days)
    WHERE day < DATE '2024-01-15'
    GROUP BY start_week, week_n
)
SELECT cell.*, cell.users / cohort.users AS retention
FROM cells cell JOIN cells cohort ON cohort.start_week = cell.start_week AND cohort.week_n = 0
