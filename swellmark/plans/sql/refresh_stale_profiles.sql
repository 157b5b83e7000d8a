-- uses: field_statistics, archive_paths, stored_numbers
WITH fresh AS (
    SELECT profile_path, field_name,
           CASE (SELECT bool_and(s.num_values IS NOT DISTINCT FROM f.num_values)
                 FROM stored_profiles s WHERE s.file_path = profile_path)
                WHEN true THEN 'kept' WHEN false THEN 'replaced' ELSE 'inserted' END AS action,
           num_values, num_nulls, mean
    FROM field_statistics f JOIN archive_paths USING (file_path)
    WHERE kind = 'observation'
    QUALIFY pos = min(pos) OVER (PARTITION BY file_path, field_name)
)
SELECT * FROM fresh WHERE action <> 'kept'
UNION ALL
SELECT file_path, field_name, 'kept', num_values, num_nulls, mean_number
FROM stored_numbers
WHERE file_path NOT IN (SELECT profile_path FROM fresh WHERE action <> 'kept')
