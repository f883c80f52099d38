-- uses: readings
WITH kept AS (SELECT city, event_time, pressure_hpa FROM readings WHERE pressure_hpa BETWEEN 850 AND 1100)
SELECT kept.*, partner.event_time AS earlier_time, kept.pressure_hpa - partner.pressure_hpa AS change_hpa
FROM kept LEFT JOIN kept partner ON partner.city = kept.city
    AND partner.event_time BETWEEN kept.event_time - INTERVAL 210 MINUTE AND kept.event_time - INTERVAL 150 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY kept.city, kept.event_time
    ORDER BY abs(date_diff('second', partner.event_time, kept.event_time) - 10800), partner.event_time
) = 1
