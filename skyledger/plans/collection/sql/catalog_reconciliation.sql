-- uses: history
WITH names AS (
    SELECT name, coalesce(entries, 0) AS entries, coalesce(row_count, 0) AS row_count, last_ingested
    FROM (SELECT name, count(*) AS entries FROM locations WHERE name IS NOT NULL GROUP BY ALL)
    FULL JOIN (
        SELECT city AS name, count(*) AS row_count, max(ingestion_time) AS last_ingested FROM history GROUP BY ALL
    )
    USING (name)
)
SELECT *,
    CASE WHEN row_count = 0 THEN 'silent'
        WHEN entries = 0 THEN 'unlisted'
        WHEN EXISTS (
            FROM history JOIN locations entry ON entry.name = city AND lat = latitude AND lon = longitude
            WHERE city = names.name AND ingestion_time = last_ingested
        ) THEN 'ok'
        ELSE 'other_coordinates'
    END AS status,
    (
        SELECT min(entry.name) FROM locations entry
        WHERE entries = 0
            AND translate(entry.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _', 'abcdefghijklmnopqrstuvwxyz')
                = translate(names.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _', 'abcdefghijklmnopqrstuvwxyz')
    ) AS likely_name
FROM names
