SELECT CAST(day AS VARCHAR) AS date, dau, views, likes, ctr
FROM $feed_by_day
WHERE day BETWEEN DATE '2024-01-09' AND DATE '2024-01-15'
ORDER BY date
