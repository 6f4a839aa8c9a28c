SELECT day,
       coalesce(nullif(concat_ws(',', CASE WHEN grouping(e.platform) = 0 THEN 'platform' END,
                                      CASE WHEN grouping(e.country) = 0 THEN 'country' END,
                                      CASE WHEN grouping(e.origin) = 0 THEN 'origin' END), ''), 'none') AS sliced_by,
       coalesce(e.platform, 'all') AS platform, coalesce(e.country, 'all') AS country,
       coalesce(e.origin, 'all') AS origin, count(DISTINCT user_id) AS dau,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr
FROM $feed_events e
GROUP BY day, CUBE (e.platform, e.country, e.origin)
