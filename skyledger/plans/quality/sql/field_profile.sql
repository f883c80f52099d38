-- uses: history
SELECT ingestion_date, measure, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count, count(*) FILTER (value = 0) AS zero_count,
    count(DISTINCT value) FILTER (isfinite(value)) AS distinct_count,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM (SELECT ingestion_time::DATE AS ingestion_date, COLUMNS('_(c|pct|hpa|ms|deg|mm|m)$')::DOUBLE FROM history)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE ingestion_date)))
GROUP BY ALL
