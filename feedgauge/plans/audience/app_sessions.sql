WITH marked AS (
    SELECT user_id, source, action, time,
           time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS after_pause
    FROM $user_events
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (source = 'messenger') AS messages_sent
FROM numbered
GROUP BY user_id, visit
