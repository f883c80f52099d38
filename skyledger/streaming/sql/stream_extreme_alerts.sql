-- uses: history, cleaned_messages
WITH limits AS (
    SELECT city, rising[(5 * len(rising) + 99) // 100] AS low, rising[(95 * len(rising) + 99) // 100] AS high
    FROM (
        SELECT city, list(temperature_c ORDER BY temperature_c) AS rising
        FROM history
        WHERE temperature_c BETWEEN -90 AND 60
        GROUP BY city
    )
    WHERE len(rising) >= 24
)
SELECT message_id, city, event_time, temperature_c, if(temperature_c < low, 'low', 'high') AS kind,
    if(temperature_c < low, low, high) AS limit_c
FROM cleaned_messages JOIN limits USING (city)
WHERE temperature_c BETWEEN -90 AND 60 AND temperature_c NOT BETWEEN low AND high
