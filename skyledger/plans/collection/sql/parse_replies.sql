-- uses: classified_replies
SELECT reply_id, name, dt, temp, feels_like, temp_min, temp_max, humidity, pressure, speed, deg, gust,
    rain_1h, rain_3h, clouds_all, visibility
FROM classified_replies
