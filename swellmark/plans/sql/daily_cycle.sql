-- uses: valid_readings
SELECT station, field_name, month(moment)::INT AS month_of_year, hour(moment)::INT AS hour_of_day,
       count(*) AS n_values, count(DISTINCT moment::DATE) AS n_days, avg(value) AS mean, stddev_samp(value) AS stddev
FROM valid_readings
GROUP BY ALL
