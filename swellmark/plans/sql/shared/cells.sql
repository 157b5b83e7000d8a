-- uses: line_kinds
WITH data_rows AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS row_no
    FROM line_kinds WHERE kind = 'data'
), raw AS (
    SELECT file_path, line_no, row_no, pos::INT AS pos, header[pos + 1] AS field_name, cells[1]::BIGINT AS ts,
           CASE WHEN cells[pos + 1] NOT IN ('', 'NA', 'nan') THEN cells[pos + 1] END AS cell_text,
           CASE WHEN regexp_full_match(cell_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf')
                THEN cell_text::DOUBLE END AS number,
           CASE WHEN number BETWEEN -1e6 AND 1e34 THEN number END AS in_range
    FROM (SELECT *, unnest(range(1, len(header))) AS pos FROM data_rows)
), typed AS (
    SELECT *, count(cell_text) OVER field > count(number) OVER field AS is_text,
           bool_and(coalesce(in_range = floor(in_range), false)) OVER field AS is_integer
    FROM raw
    WINDOW field AS (PARTITION BY file_path, pos)
)
SELECT *, CASE WHEN NOT is_text AND NOT (is_integer AND number = -32767) THEN in_range END AS num_value,
       CASE WHEN is_text THEN cell_text END AS text_value
FROM typed
