-- uses: replies
-- Every reply with the typed leaves of its body and the reason why it fails, if it does.
WITH objects AS (SELECT reply_id, body AS document FROM replies WHERE try(json_type(body)) = 'OBJECT'),
top AS (
    SELECT reply_id, member.key AS path, member.value::VARCHAR AS text
    FROM objects, json_each(document) member
    QUALIFY row_number() OVER (PARTITION BY reply_id, member.key ORDER BY member.id DESC) = 1
),
members AS (
    SELECT * FROM top
    UNION ALL
    SELECT reply_id, parent.path || '.' || member.key, member.value::VARCHAR
    FROM (FROM top WHERE text LIKE '{%') parent, json_each(parent.text) member
    QUALIFY row_number() OVER (PARTITION BY reply_id, parent.path, member.key ORDER BY member.id DESC) = 1
),
leaves AS (
    SELECT reply_id,
        max(long) FILTER (path = 'dt') AS dt,
        max(number) FILTER (path = 'main.temp') AS temp,
        max(number) FILTER (path = 'main.feels_like') AS feels_like,
        max(number) FILTER (path = 'main.temp_min') AS temp_min,
        max(number) FILTER (path = 'main.temp_max') AS temp_max,
        max(whole) FILTER (path = 'main.humidity') AS humidity,
        max(whole) FILTER (path = 'main.pressure') AS pressure,
        max(number) FILTER (path = 'wind.speed') AS speed,
        max(whole) FILTER (path = 'wind.deg') AS deg,
        max(number) FILTER (path = 'wind.gust') AS gust,
        max(number) FILTER (path = 'rain.1h') AS rain_1h,
        max(number) FILTER (path = 'rain.3h') AS rain_3h,
        max(whole) FILTER (path = 'clouds.all') AS clouds_all,
        max(whole) FILTER (path = 'visibility') AS visibility,
        list(path) FILTER (text LIKE '{%') AS records
    FROM (
        SELECT *, try_cast(text AS DOUBLE) AS number,
            if(regexp_full_match(text, '-?\d+'), try_cast(text AS BIGINT), NULL) AS long, try_cast(long AS INT) AS whole
        FROM members
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (document, records),
    coalesce(nullif(rain_1h, 0), rain_3h) AS rain_mm,
    list_contains(records, 'snow') AS has_snow,
    CASE WHEN status IS NULL THEN 'no_answer'
        WHEN status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN document IS NULL THEN 'bad_body'
        WHEN list_contains(records, 'main') IS NOT TRUE THEN 'no_main'
        WHEN list_contains(records, 'wind') IS NOT TRUE THEN 'no_wind'
    END AS failure
FROM replies LEFT JOIN objects USING (reply_id) LEFT JOIN leaves USING (reply_id)
