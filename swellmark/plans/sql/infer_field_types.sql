-- uses: cells, field_statistics
SELECT file_path, pos, field_name, data_type,
       count(*) - count(cell_text) AS n_null, count(number) AS n_numbers,
       count(cell_text) - count(number) AS n_texts,
       count(number) FILTER (NOT is_text AND num_value IS NULL) AS n_fills,
       arg_min(cell_text, line_no) FILTER (number IS NULL) AS first_text,
       min(line_no) FILTER (number IS NULL AND cell_text IS NOT NULL) AS first_text_line
FROM cells JOIN field_statistics USING (file_path, pos, field_name)
GROUP BY ALL
