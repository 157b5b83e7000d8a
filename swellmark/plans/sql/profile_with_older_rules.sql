-- uses: cells
SELECT file_path, pos, field_name, count(*) AS num_values, count(*) - count(x) - count(text_value) AS num_nulls,
       count(DISTINCT x) + count(DISTINCT text_value) AS num_unique,
       min(x) AS min_num, max(x) AS max_num, avg(x) AS mean, stddev_samp(x) AS stddev,
       num_unique < 10 AS has_distrib, count(*) FILTER ((x IS NULL) <> (num_value IS NULL)) AS n_changed
FROM (
    SELECT *, if(is_text OR (contains(field_name, 'wind_direction.') AND number < -32500), NULL, in_range) AS x
    FROM cells
)
GROUP BY file_path, pos, field_name
