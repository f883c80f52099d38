-- uses: cleaned_messages
SELECT * EXCLUDE (message_id, topic_partition, broker_time) FROM cleaned_messages
