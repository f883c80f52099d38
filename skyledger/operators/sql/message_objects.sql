-- uses: messages
-- The messages whose value is a JSON object.
SELECT message_id, try(decode(value)) AS document FROM messages WHERE try(json_type(decode(value))) = 'OBJECT'
