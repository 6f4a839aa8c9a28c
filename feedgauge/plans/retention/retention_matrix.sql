SELECT *
FROM (SELECT start_day, 'day_' || day_n AS offset_name, retention FROM $retention_cells)
PIVOT (max(retention) FOR offset_name IN (
    'day_0', 'day_1', 'day_2', 'day_3', 'day_4', 'day_5', 'day_6', 'day_7',
    'day_8', 'day_9', 'day_10', 'day_11', 'day_12', 'day_13', 'day_14', 'day_15'
))
ORDER BY start_day
