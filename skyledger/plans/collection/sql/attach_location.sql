SELECT reply_id, name, lat, lon, coalesce(listed, false) AS listed
FROM provider_replies LEFT JOIN (
    SELECT *, true AS listed FROM locations
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY lat NULLS LAST, lon NULLS LAST) = 1
) USING (name)
