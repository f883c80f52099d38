-- uses: readings
SELECT city, event_time, temperature_c, lag(temperature_c) OVER series AS previous_c,
    lead(temperature_c) OVER series AS next_c
FROM readings
WHERE isfinite(temperature_c)
WINDOW series AS (PARTITION BY city ORDER BY event_time)
QUALIFY lag(event_time) OVER series >= event_time - INTERVAL 3 HOUR
    AND lead(event_time) OVER series <= event_time + INTERVAL 3 HOUR
    AND (round(temperature_c - previous_c, 6) > 10 AND round(temperature_c - next_c, 6) > 10
        OR round(previous_c - temperature_c, 6) > 10 AND round(next_c - temperature_c, 6) > 10)
