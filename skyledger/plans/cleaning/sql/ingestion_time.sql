-- uses: messages
SELECT message_id, broker_time, TIMESTAMP '2024-04-01' AS ingestion_time FROM messages
