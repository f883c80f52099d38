-- uses: recorded_calls
SELECT * EXCLUDE (reply_id) FROM recorded_calls
