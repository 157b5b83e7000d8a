-- uses: current_readings
SELECT station, field_name, year_month, count(*) AS num_values, count(*) - count(value) AS num_nulls,
       count(DISTINCT value) AS num_unique, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
       stddev_samp(value) AS stddev, median(value) AS median,
       any_value(value ORDER BY n_equal DESC, value) AS mode_value, nullif(corr(value, previous), 'nan') AS autocorr
FROM (
    SELECT *, count(*) OVER (PARTITION BY station, field_name, year_month, value) AS n_equal,
           lag(value) OVER (PARTITION BY station, field_name, year_month ORDER BY ts) AS previous
    FROM current_readings
)
GROUP BY ALL
