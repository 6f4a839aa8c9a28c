WITH objects AS (
    SELECT DISTINCT line_id, CASE WHEN json_valid(payload) THEN payload END AS message FROM message_lines
), fields AS (
    SELECT line_id, json_type(message) AS shape, json_extract_string(message, 'time') AS clock,
           nullif(CAST(json_extract(message, 'user_id') AS VARCHAR), 'null') AS sender,
           coalesce(nullif(CAST(json_extract(message, 'reciever_id') AS VARCHAR), 'null'),
                    nullif(CAST(json_extract(message, 'receiver_id') AS VARCHAR), 'null')) AS recipient
    FROM objects
), parsed AS (
    SELECT *, try_strptime(clock, '%Y-%m-%d %H:%M:%S') AS instant,
           CASE WHEN shape IS DISTINCT FROM 'OBJECT' THEN 'bad_shape'
                WHEN CAST(try_cast(sender AS BIGINT) AS VARCHAR) IS DISTINCT FROM sender
                  OR CAST(try_cast(recipient AS BIGINT) AS VARCHAR) IS DISTINCT FROM recipient THEN 'bad_id'
                WHEN instant IS NULL OR CAST(instant AS VARCHAR) <> clock THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM fields
)
SELECT line_id, status, CASE WHEN status = 'ok' THEN try_cast(sender AS BIGINT) END AS user_id,
       CASE WHEN status = 'ok' THEN try_cast(recipient AS BIGINT) END AS receiver_id,
       CASE WHEN status = 'ok' THEN instant END AS time
FROM parsed
