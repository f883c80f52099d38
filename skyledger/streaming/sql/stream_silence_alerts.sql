-- uses: history
SELECT city, ingestion_time AS last_heard,
    lead(ingestion_time) OVER (PARTITION BY city ORDER BY ingestion_time) AS heard_again,
    (epoch_us(coalesce(heard_again, max(ingestion_time) OVER ())) - epoch_us(last_heard)) / 1e6 AS silent_s
FROM (SELECT DISTINCT city, ingestion_time FROM history)
QUALIFY silent_s > 86400
