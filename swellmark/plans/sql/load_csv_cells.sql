-- uses: cells, archive_paths
SELECT file_path, line_no, pos, station, year_month, ts, field_name, cell_text
FROM cells LEFT JOIN (FROM archive_paths WHERE kind = 'observation') USING (file_path)
