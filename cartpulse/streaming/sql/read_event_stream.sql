SELECT msg_offset, broker_time AT TIME ZONE 'UTC' AS broker_time, value FROM tracking_messages
