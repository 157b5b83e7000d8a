-- uses: archive_paths
WITH verdicts AS (
    SELECT *, CASE WHEN contains(stem, '_adcp_') THEN 'adcp' WHEN station IS NULL THEN 'no_station'
                   WHEN file_path = min(file_path) OVER (PARTITION BY month_folder, station, usable) THEN 'chosen'
                   ELSE 'further_file' END AS verdict
    FROM file_listing JOIN archive_paths USING (file_path)
    WHERE kind = 'observation'
)
SELECT file_path, base, year_month, station, verdict,
       if(verdict = 'chosen', row_number() OVER (PARTITION BY month_folder, verdict ORDER BY file_path), NULL)::INT
           AS place
FROM verdicts
