SELECT date, round_even(dau / nullif(message_senders, 0) * 100, 0) / 100 AS users_ratio,
       CAST(users_ratio AS VARCHAR) AS label
FROM $feed_daily_metrics JOIN $messenger_daily_metrics USING (date)
ORDER BY date
