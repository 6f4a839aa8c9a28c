SELECT source, metric, bucket, value, deviation_pct, chart_points, source = 'feed' AS has_link, text
FROM $current_verdicts
JOIN $alert_messages USING (source, metric, bucket)
JOIN (SELECT source, metric, count(*) AS chart_points FROM $recent_series GROUP BY source, metric) USING (source, metric)
