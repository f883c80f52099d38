-- uses: collect_observations
SELECT name AS city, lat AS latitude, lon AS longitude, temperature AS temperature_c,
    temperatureApparent AS feels_like_c,
    temperatureMin AS temperature_min_c, temperatureMax AS temperature_max_c, humidity AS humidity_pct,
    pressureSurfaceLevel AS pressure_hpa, windSpeed AS wind_speed_ms, windDirection AS wind_direction_deg,
    windGust AS wind_gust_ms, coalesce(precipitationIntensity, 0) AS precip_mm, precip_mm AS rain_acc_mm,
    cloudCover AS cloud_cover_pct, visibility AS visibility_m, make_timestamp(observationTime * 1000000) AS event_time,
    TIMESTAMP '2024-04-01' AS ingestion_time
FROM collect_observations
WHERE NOT isnan(temperature) AND observationTime BETWEEN -62135596800 AND 253402300799
