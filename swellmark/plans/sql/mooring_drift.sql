-- uses: homes
WITH fixes AS (
    SELECT station, floor(ts / 86400)::BIGINT * 86400 AS day_ts, latitude, longitude,
           2 * 6371 * asin(sqrt(least(1, sin(radians(north.value - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(north.value))
               * sin(radians(east.value - longitude) / 2) ** 2))) AS km
    FROM (FROM valid_readings WHERE field_name = 'latitude.1' AND abs(value) <= 90) north
    JOIN (FROM valid_readings WHERE field_name = 'longitude.1' AND abs(value) <= 180) east USING (station, ts)
    JOIN homes USING (station)
)
SELECT station, day_ts, count(*) AS n_fixes, latitude AS home_latitude, longitude AS home_longitude,
       median(km) AS median_km, max(km) AS max_km
FROM fixes
GROUP BY ALL
