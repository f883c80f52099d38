-- uses: sites, classified_replies
WITH places AS (
    SELECT *, coalesce(failure_share > 1e-1, false) AS isolated
    FROM sites LEFT JOIN (
        SELECT name, count(failure) / count(*) AS failure_share
        FROM classified_replies
        WHERE status NOT IN (401, 403, 429) AND status NOT BETWEEN 500 AND 599
        GROUP BY name
    ) USING (name)
)
SELECT * EXCLUDE (earlier), if(isolated, 'alone-' || earlier + 1, 'shared-' || earlier // 30 + 1) AS sweep,
    if(isolated, 1, earlier % 30 + 1)::INT AS position
FROM (SELECT *, row_number() OVER (PARTITION BY isolated ORDER BY sha256(name)) - 1 AS earlier FROM places)
