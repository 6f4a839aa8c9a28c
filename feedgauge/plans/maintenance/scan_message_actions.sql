SELECT user_id, receiver_id, time FROM $app_events WHERE source = 'messenger'
