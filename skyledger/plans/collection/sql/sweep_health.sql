-- uses: classified_replies
SELECT sweep_id, count(*) AS calls, count(failure) AS failed, count(*) FILTER (status = 429) AS throttled,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) FILTER (fetched_at < previous_at + INTERVAL 3 SECOND) AS hasty_calls,
    first(reply_id ORDER BY fetched_at, reply_id) FILTER (failure IS NOT NULL) AS first_failed_id,
    if(failed > 0, calls - failed, 0) AS withheld
FROM (
    SELECT *, lag(fetched_at) OVER (PARTITION BY sweep_id ORDER BY fetched_at, reply_id) AS previous_at
    FROM classified_replies
)
GROUP BY sweep_id
