WITH split AS (
    SELECT DISTINCT line_id, string_split(payload, chr(9)) AS fields FROM feed_lines
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS id,
           try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS instant,
           CASE WHEN len(fields) IS DISTINCT FROM 3 THEN 'bad_shape'
                WHEN id IS NULL AND fields[1] <> '\N' THEN 'bad_id'
                WHEN CAST(instant AS VARCHAR) IS DISTINCT FROM fields[3] THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, status, CASE WHEN status = 'ok' THEN id END AS user_id,
       CASE WHEN status = 'ok' THEN nullif(fields[2], '\N') END AS action,
       CASE WHEN status = 'ok' THEN instant END AS time
FROM parsed
