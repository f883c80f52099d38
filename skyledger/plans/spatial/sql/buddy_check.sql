-- uses: plausible_readings
WITH hourly AS (
    SELECT city, date_trunc('hour', event_time) AS hour_start, temperature_c, latitude AS lat, longitude AS lon
    FROM plausible_readings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY city, hour_start ORDER BY event_time DESC) = 1
)
SELECT a.city, a.hour_start, a.temperature_c, count(*) AS buddies, median(b.temperature_c) AS buddy_median_c,
    round(abs(a.temperature_c - buddy_median_c), 6) > 5 AS suspect
FROM hourly a JOIN hourly b ON a.hour_start = b.hour_start AND a.city <> b.city
WHERE 12742 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 50
GROUP BY a.city, a.hour_start, a.temperature_c
HAVING count(*) >= 3
