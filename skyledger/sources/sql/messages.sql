-- The raw topic, with its instants as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time) FROM raw_messages
