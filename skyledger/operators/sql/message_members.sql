-- uses: message_objects
-- The JSON text at each path of a message, two levels deep. Of a repeated key the last counts.
WITH top AS (
    SELECT message_id, member.key AS path, member.value::VARCHAR AS text
    FROM message_objects, json_each(document) member
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
)
SELECT * FROM top
UNION ALL
SELECT message_id, parent.path || '.' || member.key, member.value::VARCHAR
FROM (FROM top WHERE path IN ('location', 'data') AND text LIKE '{%') parent, json_each(parent.text) member
QUALIFY row_number() OVER (PARTITION BY message_id, parent.path, member.key ORDER BY member.id DESC) = 1
