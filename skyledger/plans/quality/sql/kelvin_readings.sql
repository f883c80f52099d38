-- uses: readings
WITH converted AS (
    SELECT city, event_time, temperature_c > 60 AS was_kelvin,
        COLUMNS('_c$') - if(COLUMNS('_c$') BETWEEN 183.15 AND 333.15, 273.15, 0)
    FROM readings
    WHERE temperature_c BETWEEN -90 AND 60 OR temperature_c BETWEEN 183.15 AND 333.15
),
compared AS (
    SELECT *, list_avg([
        if(lag(event_time) OVER series >= event_time - INTERVAL 12 HOUR, lag(temperature_c) OVER series, NULL),
        if(lead(event_time) OVER series <= event_time + INTERVAL 12 HOUR, lead(temperature_c) OVER series, NULL)
    ]) AS nearby_c
    FROM converted
    WINDOW series AS (PARTITION BY city ORDER BY event_time)
)
SELECT * EXCLUDE (was_kelvin), coalesce(abs(temperature_c - nearby_c) <= 15, false) AS confirmed
FROM compared
WHERE was_kelvin
