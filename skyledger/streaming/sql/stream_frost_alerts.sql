-- uses: timely_history
WITH lows AS (
    SELECT city, event_time, min(temperature_c) AS low_c
    FROM timely_history
    WHERE temperature_c BETWEEN -90 AND 60
    GROUP BY ALL
)
SELECT city, min(event_time) AS opened_at, closed_at, min(low_c) AS lowest_c
FROM (
    SELECT *, min(event_time) FILTER (low_c >= 2) OVER (PARTITION BY city ORDER BY event_time DESC) AS closed_at
    FROM lows
)
WHERE low_c <= 0
GROUP BY city, closed_at
