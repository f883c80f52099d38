-- uses: classified_replies
SELECT reply_id, rain_1h, rain_3h, rain_mm FROM classified_replies
