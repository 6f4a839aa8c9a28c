SELECT *, printf('%.2f', ctr) AS ctr_text,
       concat_ws(chr(10), 'Feed metrics for ' || date, 'DAU: ' || dau, 'Views: ' || views, 'Likes: ' || likes,
                 'CTR: ' || coalesce(ctr_text, 'n/a')) AS text
FROM $feed_daily_metrics
WHERE date = '2024-01-15'
