-- uses: envelopes
SELECT * EXCLUDE (topic_partition) FROM envelopes
