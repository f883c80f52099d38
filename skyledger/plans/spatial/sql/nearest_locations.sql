-- uses: site_distances
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY round(distance_km, 9), neighbour))::INT AS rank, neighbour,
    distance_km
FROM site_distances
QUALIFY rank <= 5
