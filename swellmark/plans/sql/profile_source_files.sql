-- uses: convert_source_files
WITH ranged AS (
    SELECT *, CASE WHEN num_value BETWEEN -1e6 AND 1e34 THEN num_value END AS kept FROM convert_source_files
), cleaned AS (
    SELECT *, if(bool_and(coalesce(kept = floor(kept), false)) OVER (PARTITION BY file_path, pos),
                 nullif(kept, -32767), kept) AS x
    FROM ranged
)
SELECT file_path, pos, field_name,
       CASE WHEN count(text_value) > 0 THEN 'object'
            WHEN bool_and(coalesce(x = floor(x), false)) THEN 'int64' ELSE 'float64' END AS data_type,
       count(*) AS num_values, count(*) - count(x) - count(text_value) AS num_nulls,
       count(DISTINCT x) + count(DISTINCT text_value) AS num_unique,
       min(x) AS min_num, max(x) AS max_num, avg(x) AS mean, stddev_samp(x) AS stddev, median(x) AS median
FROM cleaned
GROUP BY ALL
