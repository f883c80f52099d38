-- uses: timely_history
WITH wet AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY city ORDER BY event_time) + INTERVAL 2 HOUR AS after_gap
    FROM timely_history
    WHERE precip_mm > 0 AND precip_mm <= 400
)
SELECT city, min(event_time) AS first_wet, max(event_time) AS last_wet, count(*) AS row_count, max(precip_mm) AS peak_mm
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY city ORDER BY event_time) AS rain_event FROM wet)
GROUP BY city, rain_event
