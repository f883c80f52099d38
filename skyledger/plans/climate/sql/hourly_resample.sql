-- uses: plausible_readings
WITH spans AS (
    SELECT city, event_time AS from_time, temperature_c AS from_c,
        lead(event_time) OVER series AS to_time, lead(temperature_c) OVER series AS to_c
    FROM plausible_readings
    WINDOW series AS (PARTITION BY city ORDER BY event_time)
    QUALIFY to_time <= from_time + INTERVAL 6 HOUR
)
SELECT city, event_time AS grid_time, temperature_c, 0::BIGINT AS span_s
FROM plausible_readings
WHERE event_time = date_trunc('hour', event_time)
UNION ALL
SELECT city, grid_time, from_c + (to_c - from_c) * epoch(grid_time - from_time) / epoch(to_time - from_time),
    date_diff('second', from_time, to_time)
FROM (SELECT *, unnest(range(date_trunc('hour', from_time), to_time, INTERVAL 1 HOUR)) AS grid_time FROM spans)
WHERE grid_time > from_time
