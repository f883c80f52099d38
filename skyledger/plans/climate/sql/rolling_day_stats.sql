-- uses: plausible_readings
SELECT city, event_time, count(*) OVER last_day AS readings, min(temperature_c) OVER last_day AS min_c,
    max(temperature_c) OVER last_day AS max_c, avg(temperature_c) OVER last_day AS mean_c
FROM plausible_readings
WINDOW last_day AS (PARTITION BY city ORDER BY event_time RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW)
