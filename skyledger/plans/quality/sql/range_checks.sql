-- uses: readings
WITH bounded AS (
    SELECT city, event_time, unnest([
        {'rule': 'temperature_c', 'observed': temperature_c, 'low': -90e0, 'high': 60e0},
        ('humidity_pct', humidity_pct, 0, 100),
        ('pressure_hpa', pressure_hpa, 850, 1100),
        ('wind_speed_ms', wind_speed_ms, 0, 115),
        ('wind_direction_deg', wind_direction_deg, 0, 360),
        ('precip_mm', precip_mm, 0, 400),
        ('cloud_cover_pct', cloud_cover_pct, 0, 100),
        ('visibility_m', visibility_m, 0, 1e10)
    ], recursive := true)
    FROM readings
)
SELECT city, event_time, rule, observed FROM bounded WHERE observed < low OR observed > high OR isnan(observed)
UNION ALL
SELECT city, event_time, 'min_above_max', temperature_min_c FROM readings
WHERE isfinite(temperature_min_c) AND isfinite(temperature_max_c) AND temperature_min_c > temperature_max_c
UNION ALL
SELECT city, event_time, 'gust_below_speed', wind_gust_ms FROM readings
WHERE isfinite(wind_gust_ms) AND isfinite(wind_speed_ms) AND wind_gust_ms < wind_speed_ms
