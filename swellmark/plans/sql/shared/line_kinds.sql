SELECT file_path, line_no,
       string_split(line_text, ',') AS cells,
       string_split(first(line_text) OVER by_line, ',') AS header,
       CASE WHEN row_number() OVER by_line = 1 THEN 'header'
            WHEN line_text = '' THEN 'empty'
            WHEN regexp_full_match(cells[1], '[0-9]{1,11}') AND len(cells) <= len(header) THEN 'data'
            ELSE 'rejected' END AS kind
FROM csv_lines
WINDOW by_line AS (PARTITION BY file_path ORDER BY line_no)
