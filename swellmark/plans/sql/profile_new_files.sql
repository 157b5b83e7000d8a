-- uses: field_statistics, archive_paths
WITH known AS (
    SELECT file_path AS profile_path, count(*) AS n_fields,
           coalesce(max(num_values), 0) AS n_rows, coalesce(sum(num_nulls), 0) AS n_nulls
    FROM stored_profiles GROUP BY ALL
), fresh AS (
    SELECT file_path, count(*) AS n_fields, max(num_values) AS n_rows, sum(num_nulls) AS n_nulls
    FROM field_statistics GROUP BY ALL
)
SELECT file_path, profile_path,
       CASE WHEN known.n_fields > 0 THEN 'skipped' WHEN fresh.n_fields > 0 THEN 'profiled' ELSE 'empty' END AS status,
       coalesce(known.n_fields, fresh.n_fields, 0) AS n_fields, coalesce(known.n_rows, fresh.n_rows, 0) AS n_rows,
       coalesce(known.n_nulls, fresh.n_nulls, 0)::BIGINT AS n_nulls
FROM archive_paths LEFT JOIN known USING (profile_path) LEFT JOIN fresh USING (file_path)
WHERE kind = 'observation' AND file_path IN (SELECT file_path FROM csv_lines)
