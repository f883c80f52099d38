-- uses: classified_replies
SELECT name, sum(calls)::BIGINT AS polls, count(*) AS observations,
    (sum(calls) - count(*)) / sum(calls) AS wasted_share, median(age_s) AS median_age_s
FROM (
    SELECT name, count(*) AS calls, (epoch_us(min(fetched_at)) - dt * 1000000) / 1e6 AS age_s
    FROM classified_replies
    WHERE failure IS NULL AND name IS NOT NULL AND dt BETWEEN -62135596800 AND 253402300799
    GROUP BY name, dt
)
GROUP BY name
