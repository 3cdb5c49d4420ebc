SELECT msg_offset, event_time, product_id, email, action, is_corrupt FROM decoded
