SELECT field_name, raw_value, (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS n_rows,
       raw_value > 1e34 OR raw_value < -1e6 OR raw_value = -32767 AS known_fill, count(*) AS n_estimate
FROM readings
WHERE isfinite(raw_value)
GROUP BY field_name, raw_value
QUALIFY 1000 * n_estimate >= n_rows
