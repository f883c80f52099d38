-- uses: timely_history
SELECT city, window_start, count(*) AS row_count, avg(wind_speed_ms) AS mean_speed_ms,
    max(wind_gust_ms) FILTER (isfinite(wind_gust_ms)) AS max_gust_ms,
    sqrt(pow(avg(wind_speed_ms * sin(direction)), 2) + pow(avg(wind_speed_ms * cos(direction)), 2)) AS vector_speed_ms
FROM (
    SELECT *, date_trunc('hour', event_time) - to_hours(unnest([0, 1, 2])) AS window_start,
        if(wind_direction_deg BETWEEN 0 AND 360, radians(wind_direction_deg), NULL) AS direction
    FROM timely_history
    WHERE wind_speed_ms BETWEEN 0 AND 115
)
GROUP BY ALL
