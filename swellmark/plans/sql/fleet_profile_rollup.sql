-- uses: current_readings
WITH periods AS (
    SELECT quantity, station, value, unnest([year_month, year_month[:4], 'all']) AS period FROM current_readings
)
SELECT quantity, period, count(DISTINCT station) AS n_stations, count(*) AS num_values,
       count(*) - count(value) AS num_nulls, count(DISTINCT value) AS num_unique,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean, stddev_samp(value) AS stddev,
       median(value) AS median, any_value(value ORDER BY n_equal DESC, value) AS mode_value
FROM (SELECT *, count(*) OVER (PARTITION BY quantity, period, value) AS n_equal FROM periods)
GROUP BY ALL
