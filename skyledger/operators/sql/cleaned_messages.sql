-- uses: flat_messages
-- The messages that cleaning keeps, with their observations.
SELECT * EXCLUDE (observed_s) REPLACE (coalesce(precip_mm, 0) AS precip_mm, coalesce(rain_acc_mm, 0) AS rain_acc_mm),
    TIMESTAMP '2024-04-01' AS ingestion_time
FROM flat_messages
WHERE city IS NOT NULL AND NOT isnan(temperature_c) AND event_time IS NOT NULL
