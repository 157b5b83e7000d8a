-- uses: valid_readings
SELECT station, field_name, hour_ts, count(*) AS n_values, avg(value) AS value
FROM valid_readings
GROUP BY ALL
