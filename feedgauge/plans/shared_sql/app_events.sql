-- Both event tables in one, with UTC times and each row's day, bucket and segment.
SELECT e.*, CAST(time AS DATE) AS day, time_bucket(INTERVAL 15 MINUTE, time) AS bucket,
       coalesce(platform, 'unknown') AS platform, coalesce(country, 'unknown') AS country,
       coalesce(city, 'unknown') AS city, coalesce(origin, 'unknown') AS origin
FROM (
    SELECT 'feed' AS source, user_id, action, NULL AS receiver_id,
           make_timestamp(epoch_us(time)) AS time, make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM feed_actions
    UNION ALL
    SELECT 'messenger', user_id, NULL, reciever_id, make_timestamp(epoch_us(time)), make_timestamp(epoch_us(arrived_at))
    FROM message_actions
) e
LEFT JOIN app_users u ON u.user_id = e.user_id
