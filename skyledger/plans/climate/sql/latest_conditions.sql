-- uses: readings
SELECT * EXCLUDE (event_date, copies)
FROM readings
WHERE event_time <= ingestion_time
QUALIFY row_number() OVER (PARTITION BY city ORDER BY event_time DESC) = 1
