-- uses: recorded_calls, reply_data
WITH good AS (
    SELECT name, lat, lon, reply_data.* EXCLUDE (reply_id) FROM recorded_calls JOIN reply_data USING (reply_id)
)
SELECT 'lenient' AS mode, * FROM good
UNION ALL
SELECT 'strict', * FROM good WHERE (SELECT count(*) FROM good) = (SELECT count(*) FROM locations)
