WITH visits AS (SELECT DISTINCT unnest([source, 'app']) AS source, user_id, day FROM $user_events)
SELECT d.source, d.day, count(DISTINCT user_id) FILTER (v.day = d.day) AS dau,
       count(DISTINCT user_id) FILTER (v.day > d.day - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT source, day FROM visits) d
JOIN visits v ON v.source = d.source AND v.day BETWEEN d.day - 29 AND d.day
GROUP BY d.source, d.day
