-- uses: valid_readings
WITH sides AS (
    SELECT station, field_name, year_month, value, 1 AS own FROM valid_readings
    UNION ALL
    SELECT station, field_name, strftime(moment + INTERVAL 1 MONTH, '%Y-%m'), value, 0 FROM valid_readings
), steps AS (
    SELECT *, sum(own) OVER up_to / sum(own) OVER whole - sum(1 - own) OVER up_to / sum(1 - own) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY station, field_name, year_month),
           up_to AS (PARTITION BY station, field_name, year_month ORDER BY value)
)
SELECT station, field_name, year_month, count(*) FILTER (own = 1) AS n_values, count(*) FILTER (own = 0) AS n_previous,
       avg(value) FILTER (own = 1) AS mean, avg(value) FILTER (own = 0) AS previous_mean, max(abs(gap)) AS ks_distance
FROM steps
GROUP BY station, field_name, year_month
HAVING n_values > 0 AND n_previous > 0
