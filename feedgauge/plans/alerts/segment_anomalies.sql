WITH series AS (
    SELECT platform, country, city, source, metric, bucket, CAST($metric_value AS BIGINT) AS value
    FROM $app_events JOIN $series_names USING (source)
    WHERE time IS NOT NULL AND metric <> 'ctr'
    GROUP BY platform, country, city, source, metric, bucket
), tested AS (
    SELECT *, count(*) OVER baseline AS n, avg(value) OVER baseline AS mean, stddev_samp(value) OVER baseline AS std
    FROM series
    WINDOW baseline AS (
        PARTITION BY platform, country, city, source, metric ORDER BY bucket RANGE INTERVAL 1425 MINUTE PRECEDING
    )
)
SELECT * FROM tested WHERE $sigma_score > 3
