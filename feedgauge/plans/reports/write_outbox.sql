WITH winners AS (
    SELECT * FROM $attempts
    WHERE job = 'feed_report' AND outcome = 'success'
    QUALIFY row_number() OVER (PARTITION BY scheduled_at ORDER BY started_at DESC, attempt_id DESC) = 1
)
SELECT scheduled_at, attempt_id, CAST(day AS VARCHAR) AS date, count(DISTINCT user_id) AS dau,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       translate(CAST(scheduled_at AS VARCHAR), ' :', '_-') AS run_id,
       concat_ws(chr(10), 'Feed metrics for ' || day, 'DAU: ' || dau, 'Views: ' || views, 'Likes: ' || likes,
                 'CTR: ' || coalesce(printf('%.2f', likes / nullif(views, 0)), 'n/a')) AS text
FROM winners JOIN $feed_events ON day = CAST(scheduled_at AS DATE) - 1 AND arrived_at < started_at
GROUP BY scheduled_at, attempt_id, day
