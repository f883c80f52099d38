-- uses: history
WITH valued AS (
    SELECT city, event_time, ingestion_time,
        list_value(*COLUMNS(* EXCLUDE (city, event_time, ingestion_time)))::DOUBLE[] AS version
    FROM history
),
grouped AS (
    SELECT city, event_time, count(*) AS copies, count(DISTINCT version) AS versions,
        min(ingestion_time) AS first_ingested, max(ingestion_time) AS last_ingested, list(DISTINCT version) AS seen
    FROM valued
    GROUP BY ALL
)
SELECT * EXCLUDE (seen),
    array_to_string(list_filter(
        ['latitude', 'longitude', 'temperature_c', 'feels_like_c', 'temperature_min_c', 'temperature_max_c',
            'humidity_pct', 'pressure_hpa', 'wind_speed_ms', 'wind_direction_deg', 'wind_gust_ms', 'precip_mm',
            'rain_acc_mm', 'cloud_cover_pct', 'visibility_m'],
        lambda label, i: list_bool_or(list_transform(seen, lambda one: one[i] IS DISTINCT FROM seen[1][i]))
    ), ',') AS changed_columns
FROM grouped
WHERE versions > 1
