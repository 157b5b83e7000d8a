-- uses: cells
SELECT file_path, line_no, pos, field_name, ts, num_value, text_value,
       NOT is_text AND number IS NOT NULL AND num_value IS NULL AS was_fill
FROM cells
