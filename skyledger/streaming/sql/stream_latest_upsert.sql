-- uses: cleaned_messages
SELECT * EXCLUDE (message_id, topic_partition, broker_time, ingestion_time), message_id
FROM cleaned_messages
WHERE event_time <= broker_time
QUALIFY row_number() OVER (PARTITION BY city ORDER BY event_time DESC, broker_time DESC, message_id DESC) = 1
