-- uses: envelopes
-- Every message's leaves under their column names.
SELECT message_id, topic_partition, broker_time, name AS city, lat AS latitude, lon AS longitude,
    temperature AS temperature_c, temperatureApparent AS feels_like_c, temperatureMin AS temperature_min_c,
    temperatureMax AS temperature_max_c, humidity AS humidity_pct, pressureSurfaceLevel AS pressure_hpa,
    windSpeed AS wind_speed_ms, windDirection AS wind_direction_deg, windGust AS wind_gust_ms,
    precipitationIntensity AS precip_mm, rainAccumulation AS rain_acc_mm, cloudCover AS cloud_cover_pct,
    visibility AS visibility_m, observationTime AS observed_s,
    CASE WHEN observed_s BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(observed_s * 1000000) END AS event_time
FROM envelopes
