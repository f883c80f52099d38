-- The stored replies, with their instants as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM provider_replies
