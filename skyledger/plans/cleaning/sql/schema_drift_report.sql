-- uses: messages, message_members
SELECT path,
    CASE WHEN text = 'null' THEN 'null'
        WHEN text IN ('true', 'false') THEN 'boolean'
        WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
        WHEN text LIKE '"%' THEN 'string'
        WHEN text LIKE '[%' THEN 'array'
        WHEN text LIKE '{%' THEN 'object'
        ELSE 'decimal'
    END AS json_type,
    regexp_full_match(path, 'location(\.(name|lat|lon))?|data(\.(observationTime|temperature(Apparent|Min|Max)?'
        || '|humidity|pressureSurfaceLevel|wind(Speed|Direction|Gust)|precipitationIntensity|rainAccumulation'
        || '|cloudCover|visibility))?') AS declared,
    count(DISTINCT message_id) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM message_members JOIN messages USING (message_id)
GROUP BY ALL
