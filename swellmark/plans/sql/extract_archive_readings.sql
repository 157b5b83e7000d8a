-- uses: cells, archive_paths
WITH fields AS (
    SELECT DISTINCT file_path, pos, field_name, regexp_replace(field_name, '\.[^.]*$', '') AS quantity FROM cells
), flag_fields AS (
    SELECT own.file_path, own.pos, suffix, min(flag.pos) AS flag_pos
    FROM fields AS own, (VALUES ('_qc'), ('_detail_qc'), ('_release')) AS suffixes(suffix), fields AS flag
    WHERE flag.file_path = own.file_path AND flag.quantity = own.quantity || suffix AND flag.pos > own.pos
      AND NOT EXISTS (FROM fields AS next WHERE next.file_path = own.file_path AND next.quantity = own.quantity
                                            AND next.pos > own.pos AND next.pos < flag.pos)
    GROUP BY ALL
), flags AS (
    SELECT cells.file_path, line_no, flag_fields.pos,
           max(if(suffix = '_qc' AND number = floor(number), try_cast(number AS INT), NULL)) AS qc,
           max(if(suffix = '_detail_qc', cell_text, NULL)) AS detail_qc,
           max(if(suffix = '_release' AND number = floor(number), try_cast(number AS INT), NULL)) AS release_flag
    FROM flag_fields JOIN cells ON cells.file_path = flag_fields.file_path AND cells.pos = flag_pos
    GROUP BY ALL
)
SELECT station, field_name, ts, number AS raw_value, qc, detail_qc, release_flag, file_path,
       count(*) OVER (PARTITION BY station, field_name, ts) AS n_candidates
FROM cells JOIN fields USING (file_path, pos, field_name) JOIN archive_paths USING (file_path)
LEFT JOIN flags USING (file_path, line_no, pos)
WHERE kind = 'observation' AND station IS NOT NULL AND NOT regexp_matches(stem, '^sim(data)?_')
  AND field_name NOT IN ('datetime.1', 'time.1', 'time_wpm_20.1') AND NOT regexp_matches(quantity, '_(qc|release)$')
  AND (coalesce(number, qc, release_flag) IS NOT NULL OR detail_qc IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY station, field_name, ts ORDER BY file_path, line_no, pos) = 1
