-- uses: valid_readings
WITH RECURSIVE passes AS (
    SELECT station, field_name, year_month, count(*) AS n_values, 0 AS n_rounds, list(value) AS kept
    FROM valid_readings GROUP BY station, field_name, year_month
    UNION ALL
    SELECT station, field_name, year_month, n_values, n_rounds + 1, [x FOR x IN kept IF abs(x - m) <= 3 * sd] AS fewer
    FROM (SELECT *, list_avg(kept) AS m, list_stddev_samp(kept) AS sd FROM passes)
    WHERE n_rounds < 10 AND sd > 0 AND len(fewer) < len(kept)
)
SELECT station, field_name, year_month, n_values, len(kept) AS n_left, n_rounds, list_avg(kept) AS mean,
       list_stddev_samp(kept) AS stddev, list_min(kept) AS min_value, list_max(kept) AS max_value
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY station, field_name, year_month)
