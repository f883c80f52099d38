-- uses: readings, range_checks, temperature_spikes, stuck_sensors, buddy_check
WITH findings AS (
    SELECT city, event_time, rule AS flag FROM range_checks
    UNION ALL
    SELECT city, event_time, 'spike' FROM temperature_spikes
    UNION ALL
    SELECT city, event_time, 'stuck' FROM readings JOIN stuck_sensors USING (city)
    WHERE event_time BETWEEN started_at AND ended_at
    UNION ALL
    SELECT r.city, max(r.event_time), 'buddy'
    FROM readings r JOIN buddy_check b ON r.city = b.city AND date_trunc('hour', r.event_time) = b.hour_start
    WHERE b.suspect AND r.temperature_c BETWEEN -90 AND 60 AND abs(r.latitude) <= 90 AND abs(r.longitude) <= 180
    GROUP BY r.city, b.hour_start
),
flagged AS (
    SELECT *, coalesce(found, []) AS f
    FROM readings LEFT JOIN (SELECT city, event_time, list(flag ORDER BY flag) AS found FROM findings GROUP BY ALL)
        USING (city, event_time)
)
SELECT city, latitude, longitude,
    if(list_has_any(f, ['temperature_c', 'spike', 'stuck', 'buddy']), NULL, temperature_c) AS temperature_c,
    feels_like_c,
    if('min_above_max' IN f, NULL, temperature_min_c) AS temperature_min_c,
    if('min_above_max' IN f, NULL, temperature_max_c) AS temperature_max_c,
    if('humidity_pct' IN f, NULL, humidity_pct) AS humidity_pct,
    if('pressure_hpa' IN f, NULL, pressure_hpa) AS pressure_hpa,
    if('wind_speed_ms' IN f, NULL, wind_speed_ms) AS wind_speed_ms,
    if('wind_direction_deg' IN f, NULL, wind_direction_deg) AS wind_direction_deg,
    if('gust_below_speed' IN f, NULL, wind_gust_ms) AS wind_gust_ms,
    if('precip_mm' IN f, NULL, precip_mm) AS precip_mm,
    rain_acc_mm,
    if('cloud_cover_pct' IN f, NULL, cloud_cover_pct) AS cloud_cover_pct,
    if('visibility_m' IN f, NULL, visibility_m) AS visibility_m,
    event_time, ingestion_time, coalesce(array_to_string(f, ','), '') AS flags
FROM flagged
