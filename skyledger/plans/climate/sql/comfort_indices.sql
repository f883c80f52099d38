-- uses: plausible_readings
SELECT city, event_time, 243.12 * g / (17.62 - g) AS dew_point_c, t + (6.112 * exp(g) - 10) * 5 / 9 AS humidex,
    CASE WHEN t <= 10 AND isfinite(v) AND v > 4.8
        THEN 13.12 + 0.6215 * t + (0.3965 * t - 11.37) * pow(v, 0.16) END AS wind_chill_c
FROM (
    SELECT *, temperature_c AS t, 3.6 * wind_speed_ms AS v,
        CASE WHEN humidity_pct BETWEEN 1 AND 100 THEN ln(humidity_pct / 100) + 17.62 * t / (243.12 + t) END AS g
    FROM plausible_readings
)
