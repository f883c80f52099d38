SELECT message_id, try(decode(value)) AS text FROM raw_messages
