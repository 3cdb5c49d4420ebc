SELECT msg_offset, try(decode(value)) AS payload FROM tracking_messages
