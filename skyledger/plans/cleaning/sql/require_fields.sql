-- uses: cleaned_messages
SELECT message_id, city, temperature_c, event_time FROM cleaned_messages
