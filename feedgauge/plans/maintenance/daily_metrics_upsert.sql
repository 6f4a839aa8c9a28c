SELECT day, dau, views, likes, messages_sent, message_senders, message_receivers, last_delivery
FROM $app_daily_overview
JOIN (SELECT day, max($daily_delivery) AS last_delivery FROM $app_events GROUP BY day) USING (day)
