WITH winners AS (
    SELECT scheduled_at, CAST(scheduled_at AS DATE) AS due, max(started_at) AS started_at
    FROM $attempts
    WHERE job = 'app_report' AND outcome = 'success'
    GROUP BY scheduled_at
), bars AS (
    SELECT scheduled_at, day, unnest(['messages_sent', 'message_senders', 'message_receivers']) AS series,
           unnest([count(user_id), count(DISTINCT user_id), count(DISTINCT receiver_id)]) AS value
    FROM winners JOIN $message_events ON day BETWEEN due - 7 AND due - 1 AND arrived_at < started_at
    GROUP BY scheduled_at, day
)
SELECT scheduled_at, 'messenger' AS chart, series, CAST(day AS VARCHAR) AS x, CAST(value AS DOUBLE) AS y,
       CAST(value AS VARCHAR) AS label, translate(CAST(scheduled_at AS VARCHAR), ' :', '_-') AS run_id
FROM bars
