-- uses: readings
WITH spans AS (
    SELECT city, precip_mm, event_time AS to_time,
        greatest(lag(event_time) OVER (PARTITION BY city ORDER BY event_time), event_time - INTERVAL 1 HOUR)
            AS from_time,
        greatest(from_time, event_date::TIMESTAMP) AS split_time
    FROM readings
    WHERE precip_mm BETWEEN 0 AND 400
),
parts AS (
    SELECT city, precip_mm, from_time::DATE AS rain_date, date_diff('second', from_time, split_time) AS part_s
    FROM spans
    UNION ALL
    SELECT city, precip_mm, to_time::DATE, date_diff('second', split_time, to_time) FROM spans
)
SELECT city, rain_date, sum(part_s)::BIGINT AS covered_s, sum(if(precip_mm > 0, part_s, 0))::BIGINT AS wet_s,
    sum(precip_mm * part_s / 3600) AS rain_mm
FROM parts
WHERE part_s > 0
GROUP BY ALL
