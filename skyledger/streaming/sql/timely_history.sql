-- uses: history
SELECT * FROM history WHERE ingestion_time BETWEEN event_time AND event_time + INTERVAL 24 HOUR
