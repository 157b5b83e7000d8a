-- uses: cells, field_statistics
WITH counted AS (
    SELECT file_path, pos, field_name, num_value, text_value, num_values,
           count(*) AS n_rows, min(line_no) AS first_line
    FROM cells JOIN field_statistics USING (file_path, pos, field_name)
    WHERE num_unique <= 8
    GROUP BY ALL
)
SELECT file_path, pos,
       (row_number() OVER (PARTITION BY file_path, pos ORDER BY n_rows DESC, first_line))::INT AS place,
       field_name, num_value, if(text_value LIKE 'b''%''', text_value[3:-2], text_value) AS text_value,
       n_rows, n_rows / num_values AS share
FROM counted
