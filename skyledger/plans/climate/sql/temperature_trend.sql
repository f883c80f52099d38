-- uses: plausible_readings
WITH means AS (SELECT city, event_date, avg(temperature_c) AS mean_c FROM plausible_readings GROUP BY ALL)
SELECT a.city, count(DISTINCT a.event_date) + 1 AS days, min(a.event_date) AS first_date,
    max(b.event_date) AS last_date,
    median((b.mean_c - a.mean_c) / (b.event_date - a.event_date)) AS slope_c_per_day
FROM means a JOIN means b ON a.city = b.city AND a.event_date < b.event_date
GROUP BY a.city
