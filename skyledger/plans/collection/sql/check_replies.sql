-- uses: classified_replies
SELECT reply_id, sweep_id, failure FROM classified_replies
