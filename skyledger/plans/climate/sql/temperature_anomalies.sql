-- uses: plausible_readings
SELECT city, event_time, temperature_c, count(*) OVER slot AS baseline_readings,
    avg(temperature_c) OVER slot AS normal_c,
    CASE WHEN baseline_readings >= 5 AND count(DISTINCT temperature_c) OVER slot > 1
        THEN (temperature_c - normal_c) / stddev_samp(temperature_c) OVER slot
    END AS z_score
FROM plausible_readings
WINDOW slot AS (PARTITION BY city, hour(event_time) // 3)
