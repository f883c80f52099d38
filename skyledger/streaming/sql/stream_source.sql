-- uses: messages
SELECT * FROM messages
