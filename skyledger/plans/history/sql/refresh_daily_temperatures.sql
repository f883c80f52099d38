-- uses: merge_history
SELECT city, event_time::DATE AS event_date, count(*) AS readings, min(finite_c) AS min_c, max(finite_c) AS max_c,
    avg(finite_c) AS mean_c, bool_or(action <> 'kept') AS refreshed
FROM (SELECT *, if(isfinite(temperature_c), temperature_c, NULL) AS finite_c FROM merge_history)
GROUP BY ALL
