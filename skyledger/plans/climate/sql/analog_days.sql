-- uses: plausible_readings
WITH profiles AS (
    SELECT city, event_date, list(mean_c ORDER BY part) AS profile
    FROM (
        SELECT city, event_date, hour(event_time) // 6 AS part, avg(temperature_c) AS mean_c
        FROM plausible_readings
        GROUP BY ALL
    )
    GROUP BY ALL
    HAVING count(*) = 4
),
distances AS (
    SELECT a.city, a.event_date, b.event_date AS analog_date, list_distance(a.profile, b.profile) AS distance_c
    FROM profiles a JOIN profiles b ON a.city = b.city AND b.event_date < a.event_date
)
SELECT city, event_date,
    (row_number() OVER (PARTITION BY city, event_date ORDER BY round(distance_c, 6), analog_date DESC))::INT AS rank,
    analog_date, distance_c
FROM distances
QUALIFY rank <= 3
