SELECT 'messenger' AS chart, type AS series, date AS x, CAST(value AS DOUBLE) AS y, CAST(value AS VARCHAR) AS label
FROM $messenger_bars
UNION ALL
SELECT 'retention', CAST(start_day AS VARCHAR), CAST(day_n AS VARCHAR), retention, label FROM $retention_cells
UNION ALL
SELECT 'audience_ratio', 'users_ratio', date, users_ratio, label FROM $audience_ratio
