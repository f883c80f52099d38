-- uses: readings
SELECT city, event_date, count(*) AS readings, min(finite_c) AS min_c, max(finite_c) AS max_c, avg(finite_c) AS mean_c,
    first(event_time ORDER BY finite_c DESC, event_time) FILTER (finite_c IS NOT NULL) AS warmest_at,
    avg(humidity_pct) AS mean_humidity_pct, avg(pressure_hpa) AS mean_pressure_hpa,
    avg(wind_speed_ms) FILTER (isfinite(wind_speed_ms)) AS mean_wind_ms, avg(cloud_cover_pct) AS mean_cloud_pct,
    max(wind_gust_ms) FILTER (isfinite(wind_gust_ms)) AS max_gust_ms, min(visibility_m) AS min_visibility_m,
    count(*) FILTER (isfinite(precip_mm) AND precip_mm > 0) AS wet_readings
FROM (SELECT *, if(isfinite(temperature_c), temperature_c, NULL) AS finite_c FROM readings)
GROUP BY ALL
