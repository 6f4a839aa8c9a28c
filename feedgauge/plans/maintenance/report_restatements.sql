WITH reported AS (
    SELECT day, count(DISTINCT user_id) AS dau, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes
    FROM $feed_events
    WHERE arrived_at < day + 1 + TIME '10:58:00'
    GROUP BY day
)
SELECT day, coalesce(r.dau, 0) AS reported_dau, f.dau AS final_dau,
       coalesce(r.views, 0) AS reported_views, f.views AS final_views,
       coalesce(r.likes, 0) AS reported_likes, f.likes AS final_likes,
       reported_dau <> f.dau OR reported_views <> f.views OR reported_likes <> f.likes AS is_restated
FROM $feed_by_day f LEFT JOIN reported r USING (day)
