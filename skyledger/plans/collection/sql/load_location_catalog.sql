SELECT *,
    CASE WHEN name IS NULL THEN 'no_name'
        WHEN (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) IS NOT TRUE THEN 'bad_coordinates'
        WHEN entries > 1 THEN 'repeated_name'
        ELSE 'ok'
    END AS verdict
FROM (SELECT name, lat, lon, count(name) OVER (PARTITION BY name) AS entries FROM locations)
