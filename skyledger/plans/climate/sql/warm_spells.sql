-- uses: plausible_readings
WITH highs AS (SELECT city, event_date, max(temperature_c) AS high FROM plausible_readings GROUP BY ALL),
thresholds AS (SELECT city, list(high ORDER BY high)[(2 * count(*) + 2) // 3] AS threshold_c FROM highs GROUP BY city)
SELECT city, min(event_date) AS first_date, max(event_date) AS last_date, count(*)::INT AS days, max(high) AS peak_c,
    threshold_c
FROM (
    SELECT *, event_date - (row_number() OVER (PARTITION BY city ORDER BY event_date))::INT AS spell
    FROM highs JOIN thresholds USING (city)
    WHERE high >= threshold_c
)
GROUP BY city, spell, threshold_c
HAVING count(*) >= 3
