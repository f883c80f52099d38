-- uses: messages, cleaned_messages
SELECT topic_partition, date_trunc('hour', broker_time) AS hour_start, count(*) AS messages,
    sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes, count(city) AS kept,
    count(*) - count(city) AS dropped,
    count(*) FILTER (event_time < broker_time - INTERVAL 1 HOUR) AS late, max(message_id) AS last_message_id
FROM messages LEFT JOIN cleaned_messages USING (message_id, topic_partition, broker_time)
GROUP BY ALL
