-- uses: field_lists, archive_paths
SELECT min(file_path) AS first_path, len(fields)::INT AS n_fields, count(*) AS n_files,
       count(DISTINCT station) AS n_stations, count(*) / (SELECT count(*) FROM field_lists) AS file_share,
       row_number() OVER (ORDER BY count(*) DESC, min(file_path)) AS place
FROM field_lists LEFT JOIN (FROM archive_paths WHERE kind = 'source') USING (file_path)
GROUP BY fields
