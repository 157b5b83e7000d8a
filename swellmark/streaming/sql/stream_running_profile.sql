-- uses: current_readings
SELECT station, field_name, year_month, count(*) AS num_values, count(*) - count(value) AS num_nulls,
       count(*) FILTER (qc = 0) AS n_good, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean, stddev_samp(value) AS stddev
FROM current_readings
GROUP BY ALL
