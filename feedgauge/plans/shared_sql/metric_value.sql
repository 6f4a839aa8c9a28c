-- The value of `metric` over one bucket's events, as an aggregate expression.
CASE metric
    WHEN 'active_users' THEN count(DISTINCT user_id)
    WHEN 'views' THEN count(user_id) FILTER (action = 'view')
    WHEN 'likes' THEN count(user_id) FILTER (action = 'like')
    WHEN 'messages_sent' THEN count(user_id)
    ELSE round_even(
        count(user_id) FILTER (action = 'like') / nullif(count(user_id) FILTER (action = 'view'), 0) * 1000, 0
    ) / 1000
END
