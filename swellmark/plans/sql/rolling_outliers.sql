-- uses: valid_readings
SELECT station, field_name, ts, raw_value, qc, count(*) OVER history AS n_history,
       avg(value) OVER history AS history_mean, stddev_samp(value) OVER history AS history_stddev,
       (value - history_mean) / history_stddev AS z_score
FROM valid_readings
WINDOW history AS (PARTITION BY station, field_name ORDER BY ts RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 6 AND min(value) OVER history < max(value) OVER history AND abs(z_score) > 4
