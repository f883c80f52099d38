-- uses: classified_replies
SELECT name, count(*) AS calls, count(failure) AS failed, count(*) FILTER (in_streak) AS current_streak,
    min(fetched_at) FILTER (in_streak) AS failing_since, max(fetched_at) FILTER (failure IS NULL) AS last_good_at,
    count(DISTINCT sweep_id) FILTER (failure IS NOT NULL AND fails_alone) AS sweeps_blocked_alone
FROM (
    SELECT *,
        bool_and(failure IS NOT NULL) OVER (PARTITION BY name ORDER BY fetched_at DESC, reply_id DESC) AS in_streak,
        count(failure) OVER (PARTITION BY sweep_id, name) = count(failure) OVER (PARTITION BY sweep_id) AS fails_alone
    FROM classified_replies
)
WHERE name IS NOT NULL
GROUP BY name
HAVING count(failure) > 0
