-- uses: valid_readings
SELECT station,
       quantile_disc(value, 0.5) FILTER (field_name = 'latitude.1' AND abs(value) <= 90) AS latitude,
       quantile_disc(value, 0.5) FILTER (field_name = 'longitude.1' AND abs(value) <= 180) AS longitude
FROM valid_readings
GROUP BY station
HAVING latitude IS NOT NULL AND longitude IS NOT NULL
