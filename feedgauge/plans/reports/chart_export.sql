WITH points AS (
    SELECT 'feed' AS chart, metric AS series, CAST(date AS TIMESTAMP) AS starts FROM $feed_weekly_panels
    UNION ALL
    SELECT chart, series, CAST(x AS TIMESTAMP) FROM $app_report WHERE chart <> 'retention'
    UNION ALL
    SELECT 'retention', CAST(start_day AS VARCHAR), CAST(day AS TIMESTAMP) FROM $cohort_activity
    UNION ALL
    SELECT source || '_alert', metric, bucket FROM $recent_series
)
SELECT chart, series,
       CASE chart
           WHEN 'feed' THEN 'Feed metrics from ' || CAST(min(starts) AS DATE) || ' to ' || CAST(max(starts) AS DATE)
           WHEN 'messenger' THEN 'Messenger activity by day'
           WHEN 'audience_ratio' THEN 'Feed audience against messenger audience'
           WHEN 'retention' THEN 'Retention of new feed users'
           ELSE 'The ' || replace(chart, '_alert', '') || ' in the last 24 hours'
       END AS title,
       coalesce($display_names[series], 'First seen on ' || series) AS display_name,
       count(*) AS points, min(starts) AS first_at, max(starts) AS last_at
FROM points
GROUP BY chart, series
