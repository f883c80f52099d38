-- uses: classified_replies
-- The 14 data leaves of each good reply's envelope.
SELECT reply_id, dt AS observationTime, temp AS temperature, feels_like AS temperatureApparent,
    temp_min AS temperatureMin, temp_max AS temperatureMax, humidity, pressure AS pressureSurfaceLevel,
    speed AS windSpeed, deg AS windDirection, gust AS windGust, rain_mm AS precipitationIntensity,
    rain_mm AS rainAccumulation, clouds_all AS cloudCover, visibility
FROM classified_replies
WHERE failure IS NULL
