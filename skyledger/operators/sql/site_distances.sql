-- uses: sites
-- The distance between every two sites, by brute force.
SELECT a.name, b.name AS neighbour,
    12742 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
FROM sites a JOIN sites b ON a.name <> b.name
