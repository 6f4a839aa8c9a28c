WITH days AS (
    SELECT day, coalesce(dau, 0) AS dau, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, ctr,
           coalesce(messages_sent, 0) AS messages_sent, coalesce(message_senders, 0) AS message_senders,
           coalesce(message_receivers, 0) AS message_receivers
    FROM $feed_by_day FULL JOIN $messenger_by_day USING (day)
)
SELECT days.*, (days.dau - earlier.dau) / nullif(earlier.dau, 0) AS dau_change,
       (days.message_senders - earlier.message_senders) / nullif(earlier.message_senders, 0) AS senders_change
FROM days LEFT JOIN days earlier ON earlier.day = days.day - 7
