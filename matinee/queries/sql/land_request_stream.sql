SELECT message_id, msg_key, msg_value, sent_at FROM request_messages
