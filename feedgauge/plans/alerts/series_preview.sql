WITH sides AS (
    SELECT *, 'head' AS side FROM $recent_series
    QUALIFY row_number() OVER (PARTITION BY source, metric ORDER BY bucket) <= 5
    UNION ALL
    SELECT *, 'tail' FROM $recent_series
    QUALIFY row_number() OVER (PARTITION BY source, metric ORDER BY bucket DESC) <= 10
)
SELECT source, metric, side, row_number() OVER (PARTITION BY source, metric, side ORDER BY bucket) AS position,
       bucket, value
FROM sides
