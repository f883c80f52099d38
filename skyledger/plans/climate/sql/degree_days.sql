-- uses: plausible_readings
SELECT *, sum(heating) OVER to_date AS heating_to_date, sum(cooling) OVER to_date AS cooling_to_date
FROM (
    SELECT city, event_date, (min(temperature_c) + max(temperature_c)) / 2 AS mid_c,
        greatest(18 - mid_c, 0) AS heating, greatest(mid_c - 18, 0) AS cooling
    FROM plausible_readings
    GROUP BY city, event_date
)
WINDOW to_date AS (PARTITION BY city, year(event_date), month(event_date) ORDER BY event_date)
