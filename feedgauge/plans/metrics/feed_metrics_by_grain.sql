SELECT grain, CAST(date_trunc(grain, time) AS TIMESTAMP) AS period_start, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr
FROM (SELECT user_id, action, time, unnest(['hour', 'day', 'week', 'month']) AS grain FROM $feed_events)
GROUP BY grain, period_start
