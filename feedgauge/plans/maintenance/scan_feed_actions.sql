SELECT user_id, action, time FROM $app_events WHERE source = 'feed'
