-- uses: timely_messages
SELECT DISTINCT * EXCLUDE (message_id, topic_partition, broker_time, ingestion_time) FROM timely_messages
