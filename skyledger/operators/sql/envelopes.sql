-- uses: messages, message_members
-- Every message with its 17 typed leaves.
SELECT message_id, topic_partition, broker_time,
    max(text ->> '$') FILTER (path = 'location.name' AND text[1] NOT IN ('[', '{')) AS name,
    max(number) FILTER (path = 'location.lat') AS lat,
    max(number) FILTER (path = 'location.lon') AS lon,
    max(long) FILTER (path = 'data.observationTime') AS observationTime,
    max(number) FILTER (path = 'data.temperature') AS temperature,
    max(number) FILTER (path = 'data.temperatureApparent') AS temperatureApparent,
    max(number) FILTER (path = 'data.temperatureMin') AS temperatureMin,
    max(number) FILTER (path = 'data.temperatureMax') AS temperatureMax,
    max(whole) FILTER (path = 'data.humidity') AS humidity,
    max(whole) FILTER (path = 'data.pressureSurfaceLevel') AS pressureSurfaceLevel,
    max(number) FILTER (path = 'data.windSpeed') AS windSpeed,
    max(whole) FILTER (path = 'data.windDirection') AS windDirection,
    max(number) FILTER (path = 'data.windGust') AS windGust,
    max(number) FILTER (path = 'data.precipitationIntensity') AS precipitationIntensity,
    max(number) FILTER (path = 'data.rainAccumulation') AS rainAccumulation,
    max(whole) FILTER (path = 'data.cloudCover') AS cloudCover,
    max(whole) FILTER (path = 'data.visibility') AS visibility
FROM messages LEFT JOIN (
    SELECT *, try_cast(text AS DOUBLE) AS number,
        if(regexp_full_match(text, '-?\d+'), try_cast(text AS BIGINT), NULL) AS long, try_cast(long AS INT) AS whole
    FROM message_members
) USING (message_id)
GROUP BY ALL
