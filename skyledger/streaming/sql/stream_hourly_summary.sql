-- uses: timely_messages
SELECT city, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count, min(finite_c) AS min_c,
    max(finite_c) AS max_c, avg(finite_c) AS mean_c, avg(humidity_pct) AS mean_humidity_pct,
    max(precip_mm) FILTER (isfinite(precip_mm)) AS max_precip_mm
FROM (SELECT *, if(isfinite(temperature_c), temperature_c, NULL) AS finite_c FROM timely_messages)
GROUP BY ALL
