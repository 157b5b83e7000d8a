-- uses: valid_readings
WITH hours AS (
    SELECT station, field_name, hour_ts, avg(value) AS value FROM valid_readings WHERE qc = 0 GROUP BY ALL
), pairs AS (
    SELECT a.station, a.field_name, a.value AS x, b.value AS y
    FROM hours a JOIN hours b ON (a.station, a.field_name, a.hour_ts + 3600) = (b.station, b.field_name, b.hour_ts)
), fits AS (
    SELECT station, field_name, count(*) AS n_pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY ALL HAVING count(*) >= 3 AND max(x) - min(x) > 1e-9
)
SELECT fits.*, sqrt(sum((y - intercept - slope * x) ** 2) / (count(*) - 2)) AS residual_stddev
FROM fits JOIN pairs USING (station, field_name)
GROUP BY ALL
