-- uses: history
-- The winning row of each city and event time.
SELECT *, event_time::DATE AS event_date, count(*) OVER (PARTITION BY city, event_time) AS copies
FROM history
QUALIFY row_number() OVER (
    PARTITION BY city, event_time
    ORDER BY ingestion_time DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST, temperature_c DESC,
        feels_like_c DESC NULLS LAST, temperature_min_c DESC NULLS LAST, temperature_max_c DESC NULLS LAST,
        humidity_pct DESC NULLS LAST, pressure_hpa DESC NULLS LAST, wind_speed_ms DESC NULLS LAST,
        wind_direction_deg DESC NULLS LAST, wind_gust_ms DESC NULLS LAST, precip_mm DESC, rain_acc_mm DESC,
        cloud_cover_pct DESC NULLS LAST, visibility_m DESC NULLS LAST
) = 1
