-- uses: archive_paths
WITH datasets AS (
    SELECT month_folder, stem, bool_or(kind = 'source') AS has_source, bool_or(kind = 'observation') AS has_csv,
           bool_or(kind = 'profile') AS has_profile,
           max(modified_at) FILTER (kind = 'source') AS source_at,
           max(modified_at) FILTER (kind = 'observation') AS csv_at,
           max(modified_at) FILTER (kind = 'profile') AS profile_at
    FROM file_listing JOIN archive_paths USING (file_path)
    GROUP BY ALL
)
SELECT month_folder, stem, has_source, has_csv, has_profile,
       CASE WHEN has_source AND NOT has_csv THEN 'convert' WHEN NOT has_csv THEN 'orphan'
            WHEN source_at > csv_at THEN 'reconvert' WHEN NOT has_profile THEN 'profile'
            WHEN csv_at > profile_at THEN 'reprofile' ELSE 'done' END AS next_step
FROM datasets
