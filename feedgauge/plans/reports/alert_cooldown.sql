WITH RECURSIVE
looks AS (
    SELECT *, bucket + INTERVAL 15 MINUTE * ahead AS run_at FROM $alert_series, range(1, 97) steps(ahead)
),
fired AS MATERIALIZED (
    SELECT run_at, source, metric, bucket, value,
           row_number() OVER (PARTITION BY source, metric ORDER BY run_at) AS number
    FROM (
        SELECT run_at, source, metric, max(bucket) AS bucket, arg_max_null(value, bucket) AS value,
               avg(value) AS mean, stddev_samp(value) AS std
        FROM looks
        GROUP BY run_at, source, metric
    )
    WHERE $sigma_score > 3
),
decided AS (
    SELECT *, run_at AS last_sent_at FROM fired WHERE number = 1
    UNION ALL
    SELECT f.*, if(f.run_at < d.last_sent_at + INTERVAL 1 HOUR, d.last_sent_at, f.run_at)
    FROM fired f JOIN decided d ON (f.source, f.metric, f.number) = (d.source, d.metric, d.number + 1)
)
SELECT run_at, source, metric, bucket, value, run_at = last_sent_at AS is_sent, last_sent_at FROM decided
