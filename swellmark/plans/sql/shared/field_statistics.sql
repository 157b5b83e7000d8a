-- uses: cells
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY file_path, pos, num_value, text_value) AS n_equal,
           lag(num_value) OVER (PARTITION BY file_path, pos ORDER BY line_no) AS previous
    FROM cells
)
SELECT file_path, pos, field_name,
       CASE WHEN bool_or(is_text) THEN 'object'
            WHEN bool_and(coalesce(num_value = floor(num_value), false)) THEN 'int64'
            ELSE 'float64' END AS data_type,
       count(*) AS num_values,
       count(*) - count(num_value) - count(text_value) AS num_nulls,
       count(DISTINCT num_value) + count(DISTINCT text_value) AS num_unique,
       min(num_value) AS min_num, max(num_value) AS max_num,
       any_value(num_value ORDER BY n_equal DESC, num_value) AS mode_num,
       min(text_value) AS min_text, max(text_value) AS max_text,
       any_value(text_value ORDER BY n_equal DESC, text_value) AS mode_text,
       avg(num_value) AS mean, stddev_samp(num_value) AS stddev, median(num_value) AS median,
       nullif(corr(num_value, previous), 'nan') AS autocorr
FROM ranked
GROUP BY ALL
