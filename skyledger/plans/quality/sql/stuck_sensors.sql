-- uses: readings
SELECT city, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings, temperature_c
FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY event_time)
        - row_number() OVER (PARTITION BY city, temperature_c ORDER BY event_time) AS run
    FROM readings
    WHERE isfinite(temperature_c)
)
GROUP BY city, temperature_c, run
HAVING count(*) >= 4 AND ended_at >= started_at + INTERVAL 6 HOUR
