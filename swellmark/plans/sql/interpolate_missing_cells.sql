-- uses: filled_cells
SELECT file_path, pos, line_no, field_name, ts, filled_value, fill_kind
FROM filled_cells
WHERE num_value IS NULL
