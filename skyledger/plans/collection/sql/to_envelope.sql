-- uses: attach_location, reply_data
SELECT * EXCLUDE (listed) FROM attach_location JOIN reply_data USING (reply_id) WHERE listed
