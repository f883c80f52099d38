-- uses: history
WITH delays AS (
    SELECT *, ingestion_time::DATE AS ingestion_date,
        (epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6 AS delay_s,
        max(event_time) FILTER (event_time <= ingestion_time) OVER (
            PARTITION BY city ORDER BY epoch_us(ingestion_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM history
),
dates AS (
    SELECT ingestion_date, count(*) AS row_count, count(*) FILTER (delay_s < 0) AS future_rows,
        count(*) FILTER (delay_s > 3600) AS over_hour, count(*) FILTER (delay_s > 86400) AS over_day,
        count(*) FILTER (delay_s >= 0 AND newest_before > event_time) AS out_of_order,
        list(delay_s ORDER BY delay_s) FILTER (delay_s >= 0) AS rising
    FROM delays
    GROUP BY ALL
)
SELECT * EXCLUDE (rising), rising[(50 * len(rising) + 99) // 100] AS p50_s,
    rising[(99 * len(rising) + 99) // 100] AS p99_s
FROM dates
