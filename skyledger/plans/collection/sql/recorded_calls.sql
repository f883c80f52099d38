-- uses: replies
-- Each catalog entry with the newest stored reply for its name.
SELECT name, lat, lon, reply_id, status, body, if(reply_id IS NULL, 'NoReply', error) AS error
FROM locations LEFT JOIN (
    FROM replies QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, reply_id DESC) = 1
) USING (name)
