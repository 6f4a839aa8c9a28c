WITH points AS (
    SELECT source, metric, CAST(round(value * 1000) AS BIGINT) * 10 AS place FROM $recent_series WHERE value IS NOT NULL
), ranges AS (
    SELECT source, metric, CASE WHEN min(place) = max(place) THEN 5000 ELSE 0 END AS margin,
           min(place) - margin AS low, (max(place) + margin - low) // 10 AS step
    FROM points
    GROUP BY source, metric
)
SELECT source, metric, bin, (low + step * (bin - 1)) / 10000 AS bin_low, (low + step * bin) / 10000 AS bin_high,
       count(*) FILTER (place >= low + step * (bin - 1) AND (place < low + step * bin OR bin = 10)) AS buckets
FROM (SELECT *, unnest(range(1, 11)) AS bin FROM ranges) JOIN points USING (source, metric)
GROUP BY source, metric, bin, low, step
