-- uses: messages, message_objects, flat_messages
SELECT message_id, messages.broker_time,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN document IS NULL THEN 'not_object'
        WHEN city IS NULL THEN 'no_city'
        WHEN temperature_c IS NULL OR isnan(temperature_c) THEN 'no_temperature'
        WHEN observed_s IS NULL THEN 'no_time'
        WHEN event_time IS NULL THEN 'time_out_of_range'
    END AS reason,
    coalesce(octet_length(value), 0) AS value_bytes
FROM messages JOIN flat_messages USING (message_id) LEFT JOIN message_objects USING (message_id)
WHERE reason IS NOT NULL
