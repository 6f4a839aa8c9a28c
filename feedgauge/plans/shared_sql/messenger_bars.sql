-- The messenger's last seven days, one row per date and metric.
SELECT date, unnest(['messages_sent', 'message_senders', 'message_receivers']) AS type,
       unnest([messages_sent, message_senders, message_receivers]) AS value
FROM $messenger_daily_metrics
