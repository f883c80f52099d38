-- uses: flat_messages
SELECT message_id, observed_s, event_time FROM flat_messages
