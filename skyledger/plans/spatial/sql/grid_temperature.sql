-- uses: sites, plausible_readings
WITH nodes AS (
    SELECT name, lat_index::INT AS lat_index, lon_index::INT AS lon_index,
        12742 * asin(sqrt(least(1, pow(sin(radians(lat_index / 2 - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(lat_index / 2)) * pow(sin(radians(lon_index / 2 - lon) / 2), 2)))) AS km
    FROM (SELECT *, unnest(range(-360, 360)) AS lon_index FROM sites)
    JOIN range(-179, 180) parallels(lat_index) ON abs(lat_index / 2 - lat) < 1
    WHERE km <= 50
)
SELECT event_date, lat_index, lon_index, count(*) AS sites,
    sum(mean_c / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temperature_c
FROM (SELECT city AS name, event_date, avg(temperature_c) AS mean_c FROM plausible_readings GROUP BY ALL)
JOIN nodes USING (name)
GROUP BY ALL
