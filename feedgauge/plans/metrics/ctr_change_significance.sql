WITH user_days AS (
    SELECT day, user_id, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM $user_events
    WHERE source = 'feed' AND action IN ('view', 'like')
    GROUP BY day, user_id
),
days AS (
    SELECT day, sum(views) AS all_views, sum(likes) / sum(views) AS ctr FROM user_days GROUP BY day HAVING all_views > 0
),
terms AS (SELECT day, user_id, (likes - ctr * views) / all_views AS term FROM user_days JOIN days USING (day)),
errors AS (
    SELECT day, count(*) AS users, sqrt(sum((coalesce(term, 0) - coalesce(earlier, 0)) ** 2)) AS std_error
    FROM terms FULL JOIN (SELECT day + 7 AS day, user_id, term AS earlier FROM terms) USING (day, user_id)
    GROUP BY day
)
SELECT d.day, users, d.ctr, w.ctr AS ctr_week_ago, d.ctr - w.ctr AS difference, std_error,
       std_error > 1e-15 AND round(abs(difference) / std_error, 9) > 3 AS is_significant
FROM days d JOIN days w ON w.day = d.day - 7 JOIN errors e ON e.day = d.day
