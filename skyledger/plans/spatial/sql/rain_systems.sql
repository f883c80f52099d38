-- uses: readings
WITH RECURSIVE wet AS (
    SELECT city, precip_mm, date_trunc('hour', event_time) AS hour_start, floor(latitude)::INT AS lat,
        if(longitude = 180, -180, floor(longitude))::INT AS lon,
        dense_rank() OVER (ORDER BY hour_start, lat, lon) AS cell
    FROM readings
    WHERE precip_mm > 0 AND precip_mm <= 400 AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
wet_cells AS (SELECT DISTINCT cell, hour_start, lat, lon FROM wet),
touching AS (
    SELECT a.cell, b.cell AS other
    FROM wet_cells a JOIN wet_cells b
        ON b.hour_start BETWEEN a.hour_start - INTERVAL 1 HOUR AND a.hour_start + INTERVAL 1 HOUR
    WHERE abs(a.lat - b.lat) <= 1 AND abs(a.lon - b.lon) IN (0, 1, 359)
),
reached AS (
    SELECT cell, cell AS origin FROM touching GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT other, origin FROM reached JOIN touching USING (cell)
)
SELECT min(hour_start) AS first_hour, arg_min(lat, cell) AS first_lat, arg_min(lon, cell) AS first_lon,
    max(hour_start) AS last_hour, count(DISTINCT cell) AS cells, count(DISTINCT city) AS cities,
    max(precip_mm) AS peak_mm
FROM wet JOIN (SELECT cell, min(origin) AS rain_system FROM reached GROUP BY cell) USING (cell)
GROUP BY rain_system
