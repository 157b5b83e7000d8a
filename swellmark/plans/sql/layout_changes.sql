-- uses: field_lists, archive_paths
WITH chained AS (
    SELECT file_path, station, fields, lag(file_path) OVER chain AS previous_path, lag(fields) OVER chain AS earlier
    FROM field_lists JOIN archive_paths USING (file_path)
    WHERE kind = 'source' AND usable
    WINDOW chain AS (PARTITION BY base, station ORDER BY file_path)
)
SELECT file_path, station, previous_path,
       [f FOR f IN fields IF NOT list_contains(earlier, f)] AS added_fields,
       [f FOR f IN earlier IF NOT list_contains(fields, f)] AS removed_fields,
       [f FOR f IN fields IF list_contains(earlier, f)] <> [f FOR f IN earlier IF list_contains(fields, f)] AS reordered
FROM chained
WHERE fields <> earlier
