WITH heard AS (
    SELECT DISTINCT source, unnest(['total', 'platform:' || platform]) AS scope, bucket
    FROM $app_events
    WHERE time IS NOT NULL
)
SELECT source, scope, lag(bucket) OVER (PARTITION BY source, scope ORDER BY bucket) + INTERVAL 15 MINUTE AS silent_from,
       bucket AS silent_until, date_diff('minute', silent_from, bucket) // 15 AS buckets
FROM heard
QUALIFY buckets > 0
