SELECT source, day, row_number() OVER (PARTITION BY source, day ORDER BY events DESC, user_id) AS place,
       user_id, events, events / sum(events) OVER (PARTITION BY source, day) AS share
FROM (SELECT source, day, user_id, count(*) AS events FROM $user_events GROUP BY source, day, user_id)
QUALIFY place <= 10
