-- One possible position per catalog name.
SELECT name, lat, lon
FROM locations
WHERE name IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY name ORDER BY lat, lon) = 1
