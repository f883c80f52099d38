-- uses: readings
SELECT city, event_date,
    arg_max(latitude, event_time) FILTER (isfinite(latitude) AND isfinite(longitude)) AS latitude,
    arg_max(longitude, event_time) FILTER (isfinite(latitude) AND isfinite(longitude)) AS longitude,
    count(*) AS readings,
    list({
        'epoch_s': epoch_us(event_time) // 1000000,
        'temperature_c': if(isfinite(temperature_c), temperature_c, NULL),
        'humidity_pct': humidity_pct,
        'wind_speed_ms': if(isfinite(wind_speed_ms), wind_speed_ms, NULL),
        'precip_mm': if(isfinite(precip_mm), precip_mm, NULL)
    } ORDER BY event_time) AS observations
FROM readings
GROUP BY city, event_date
