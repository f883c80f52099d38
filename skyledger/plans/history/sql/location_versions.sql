-- uses: readings
WITH marked AS (
    SELECT *,
        [latitude, longitude]
            IS DISTINCT FROM lag([latitude, longitude]) OVER (PARTITION BY city ORDER BY event_time) AS moved
    FROM readings
    WHERE isfinite(latitude) AND isfinite(longitude)
)
SELECT city, version, latitude, longitude, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY city ORDER BY version) AS valid_to, count(*) AS readings
FROM (SELECT *, (sum(moved::INT) OVER (PARTITION BY city ORDER BY event_time))::INT AS version FROM marked)
GROUP BY city, version, latitude, longitude
