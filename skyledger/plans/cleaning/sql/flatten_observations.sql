-- uses: flat_messages
SELECT * EXCLUDE (topic_partition, broker_time, event_time) FROM flat_messages
