-- uses: valid_readings
WITH centred AS (
    SELECT station, field_name, ts, value, value - avg(value) OVER (PARTITION BY station, field_name) AS x
    FROM valid_readings
)
SELECT station, field_name, period_s, count(*) AS n_values,
       2 * sqrt(avg(x * cos(2 * pi() * (ts % period_s) / period_s)) ** 2
              + avg(x * sin(2 * pi() * (ts % period_s) / period_s)) ** 2) AS amplitude
FROM (SELECT *, unnest([43200, 44712, 86400, 604800]) AS period_s FROM centred)
GROUP BY ALL
HAVING min(value) < max(value)
