-- uses: readings
SELECT city, sector, band, count(*) AS readings, avg(wind_speed_ms) AS mean_speed_ms,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM (
    SELECT *,
        CASE WHEN wind_speed_ms < 0.5 THEN 'calm'
            WHEN wind_direction_deg BETWEEN 0 AND 360
            THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][1 + (wind_direction_deg + 22) // 45]
        END AS sector,
        CASE WHEN wind_speed_ms < 3 THEN 0 WHEN wind_speed_ms < 6 THEN 1 WHEN wind_speed_ms < 10 THEN 2
            ELSE 3
        END AS band
    FROM readings
    WHERE wind_speed_ms BETWEEN 0 AND 115 AND sector IS NOT NULL
)
GROUP BY city, sector, band
