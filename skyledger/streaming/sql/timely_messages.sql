-- uses: cleaned_messages
SELECT * FROM cleaned_messages WHERE broker_time BETWEEN event_time AND event_time + INTERVAL 24 HOUR
