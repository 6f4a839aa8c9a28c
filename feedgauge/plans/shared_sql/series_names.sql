-- The six series that alerts watch.
SELECT *
FROM (VALUES ('feed', 'active_users'), ('feed', 'views'), ('feed', 'likes'), ('feed', 'ctr'),
             ('messenger', 'active_users'), ('messenger', 'messages_sent')) names(source, metric)
