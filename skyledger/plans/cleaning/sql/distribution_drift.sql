-- uses: history, normalize_observations
WITH samples AS (SELECT *, false AS is_new FROM history UNION ALL SELECT *, true FROM normalize_observations),
counts AS (
    SELECT measure, if(isfinite(amount), amount, NULL) AS value,
        count(*) FILTER (isfinite(amount) AND NOT is_new) AS old, count(*) FILTER (isfinite(amount) AND is_new) AS new
    FROM (SELECT is_new, COLUMNS('_(c|pct|hpa|ms|deg|mm|m)$')::DOUBLE FROM samples)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE is_new)))
    GROUP BY ALL
),
shares AS (
    SELECT *,
        sum(old) OVER rising / nullif(sum(old) OVER whole, 0)
            - sum(new) OVER rising / nullif(sum(new) OVER whole, 0) AS apart
    FROM counts
    WINDOW rising AS (PARTITION BY measure ORDER BY value), whole AS (PARTITION BY measure)
)
SELECT measure, sum(old)::BIGINT AS old_values, sum(new)::BIGINT AS new_values,
    sum(value * old) / nullif(sum(old), 0) AS old_mean, sum(value * new) / nullif(sum(new), 0) AS new_mean,
    max(abs(apart)) AS ks_distance
FROM shares
GROUP BY ALL
