-- The readable name of each series, as a map.
MAP {'dau': 'Daily active users', 'active_users': 'Active users', 'views': 'Views', 'likes': 'Likes',
     'ctr': 'Click-through rate', 'messages_sent': 'Messages', 'message_senders': 'People writing',
     'message_receivers': 'People written to', 'users_ratio': 'Feed users per sender'}
