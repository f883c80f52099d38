-- The stored history, with its instants as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(event_time)) AS event_time,
    make_timestamp(epoch_us(ingestion_time)) AS ingestion_time
)
FROM observation_history
