-- uses: replies
WITH marked AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS bucket,
        status IS NULL OR status BETWEEN 500 AND 599 AS missed
    FROM replies
),
buckets AS (
    SELECT bucket, 2 * count(*) FILTER (missed) > count(*) AS down,
        sum((NOT down)::INT) OVER (ORDER BY bucket) AS outage
    FROM marked
    GROUP BY bucket
)
SELECT min(bucket) AS started_at, max(bucket) + INTERVAL 10 MINUTE AS ended_at, count(*) AS calls,
    count(*) FILTER (missed) AS unserved, count(DISTINCT name) FILTER (missed) AS places,
    count(DISTINCT sweep_id) FILTER (missed) AS sweeps
FROM marked JOIN buckets USING (bucket)
WHERE down
GROUP BY outage
