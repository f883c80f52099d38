-- uses: site_distances, plausible_readings
WITH hourly AS (
    SELECT city, date_trunc('hour', event_time) AS hour_start, avg(temperature_c) AS t
    FROM plausible_readings
    GROUP BY ALL
)
SELECT name AS name_a, neighbour AS name_b, distance_km, count(*) AS shared_hours,
    if(max(a.t) - min(a.t) > 1e-12 AND max(b.t) - min(b.t) > 1e-12, corr(a.t, b.t), NULL) AS correlation,
    avg(abs(a.t - b.t)) AS mean_abs_diff_c
FROM site_distances JOIN hourly a ON a.city = name JOIN hourly b ON b.city = neighbour AND b.hour_start = a.hour_start
WHERE name < neighbour AND distance_km <= 50
GROUP BY ALL
HAVING count(*) >= 24
