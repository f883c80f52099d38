-- uses: plausible_readings
SELECT CASE grouping(lat_band, lon_band, event_date)
        WHEN 0 THEN 'cell_day' WHEN 2 THEN 'band_day' WHEN 6 THEN 'day' WHEN 1 THEN 'cell' ELSE 'all'
    END AS level,
    lat_band, lon_band, event_date, count(DISTINCT city) AS cities, count(*) AS city_days,
    avg(day_mean) AS mean_c, min(day_min) AS min_c, max(day_max) AS max_c
FROM (
    SELECT city, event_date, (floor(arg_max(latitude, event_time) / 10) * 10)::INT AS lat_band,
        (floor(arg_max(longitude, event_time) / 10) * 10)::INT AS lon_band,
        avg(temperature_c) AS day_mean, min(temperature_c) AS day_min, max(temperature_c) AS day_max
    FROM plausible_readings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
GROUP BY GROUPING SETS (
    (lat_band, lon_band, event_date), (lat_band, event_date), (event_date), (lat_band, lon_band), ()
)
HAVING count(*) > 0
