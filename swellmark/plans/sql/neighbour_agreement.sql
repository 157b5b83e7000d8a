-- uses: nearest_stations, resample_readings
WITH hours AS (
    FROM resample_readings WHERE freq_hours = 1 AND mean IS NOT NULL AND field_name NOT IN ('latitude.1', 'longitude.1')
), compared AS (
    SELECT own.station, own.field_name, neighbour, distance_km, own.mean - other.mean AS plain,
           if(contains(own.field_name, '_direction.'), plain - 360 * floor((round(plain, 6) + 180) / 360), plain)
               AS difference
    FROM nearest_stations
    JOIN hours own USING (station)
    JOIN hours other ON (other.station, other.field_name, other.bucket_ts) = (neighbour, own.field_name, own.bucket_ts)
    WHERE distance_km <= 150
)
SELECT station, field_name, neighbour, distance_km, count(*) AS n_hours,
       avg(difference) AS bias, sqrt(avg(difference ** 2)) AS rms_difference
FROM compared
GROUP BY ALL
