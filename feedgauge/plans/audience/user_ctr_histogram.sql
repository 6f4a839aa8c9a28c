WITH user_weeks AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week, user_id, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes, least(1 + (10 * likes) // views, 10) AS bin
    FROM $user_events
    GROUP BY week, user_id
    HAVING views > 0
)
SELECT week, bin, count(user_id) AS users, CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes
FROM (SELECT DISTINCT week, unnest(range(1, 11)) AS bin FROM user_weeks) LEFT JOIN user_weeks USING (week, bin)
GROUP BY week, bin
