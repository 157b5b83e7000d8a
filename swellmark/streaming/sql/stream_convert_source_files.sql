-- uses: convert_source_files
SELECT file_path, regexp_replace(file_path, '([^/]*)\.nc$', 'csv/\1.csv') AS out_path, max(len(times)) AS n_rows,
       (count(*) + 2 - count(DISTINCT var_name) FILTER (var_name IN ('time', 'time_wpm_20')))::INT AS n_fields,
       (SELECT count(*) - count(num_value) - count(text_value)
        FROM convert_source_files c WHERE c.file_path = v.file_path) AS n_null_cells,
       min(list_min(times)) AS min_ts, max(list_max(times)) AS max_ts
FROM source_variables v
GROUP BY file_path
