-- uses: classified_replies
SELECT fetched_at::DATE AS fetch_date,
    CASE WHEN rain_1h <> 0 THEN 'one_hour'
        WHEN rain_3h IS NOT NULL THEN if(rain_1h = 0, 'three_hour_over_zero', 'three_hour')
        ELSE if(rain_1h = 0, 'zero_lost', 'unreported')
    END AS source,
    count(*) AS replies, sum(rain_mm) AS rain_mm, count(*) FILTER (has_snow) AS snow_replies
FROM classified_replies
WHERE failure IS NULL
GROUP BY ALL
