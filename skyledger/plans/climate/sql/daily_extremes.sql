-- uses: readings, plausible_readings
WITH scores AS (
    SELECT event_date, city, event_time, 'hottest' AS category, temperature_c AS score, -score AS placing_by
    FROM plausible_readings
    UNION ALL
    SELECT event_date, city, event_time, 'coldest', temperature_c, temperature_c FROM plausible_readings
    UNION ALL
    SELECT event_date, city, event_time, 'windiest', wind_speed_ms, -wind_speed_ms
    FROM readings
    WHERE wind_speed_ms BETWEEN 0 AND 115
    UNION ALL
    SELECT event_date, city, event_time, 'wettest', precip_mm, -precip_mm
    FROM readings
    WHERE precip_mm > 0 AND precip_mm <= 400
)
SELECT event_date, category,
    (row_number() OVER (PARTITION BY event_date, category ORDER BY placing_by, city))::INT AS rank,
    city, score, event_time AS observed_at
FROM (
    FROM scores QUALIFY row_number() OVER (PARTITION BY event_date, category, city ORDER BY placing_by, event_time) = 1
)
QUALIFY rank <= 10
