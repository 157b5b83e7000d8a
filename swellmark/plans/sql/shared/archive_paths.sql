WITH paths AS (
    SELECT file_path FROM file_listing
    UNION SELECT file_path FROM csv_lines
    UNION SELECT file_path FROM stored_profiles
    UNION SELECT file_path FROM field_catalog
), forms (kind, pattern) AS (
    VALUES ('source', '(?s)^(.+)/([0-9]{4})/(0[1-9]|1[0-2])/([^/]+)\.nc$'),
           ('observation', '(?s)^(.+)/([0-9]{4})/(0[1-9]|1[0-2])/csv/([^/]+)\.csv$'),
           ('profile', '(?s)^(.+)/([0-9]{4})/(0[1-9]|1[0-2])/analysis/analysis_([^/]+)\.csv$')
)
SELECT file_path, kind,
       regexp_extract(file_path, pattern, 1) AS base,
       regexp_extract(file_path, pattern, 2) AS yyyy,
       regexp_extract(file_path, pattern, 3) AS mm,
       regexp_extract(file_path, pattern, 4) AS stem,
       yyyy || '-' || mm AS year_month,
       base || '/' || yyyy || '/' || mm AS month_folder,
       month_folder || '/analysis/analysis_' || stem || '.csv' AS profile_path,
       regexp_replace(regexp_replace(regexp_replace(stem, '^simdata_', ''), '^sim_', ''), '^NDBC_', '') AS bare,
       CASE WHEN contains(bare, '_') THEN split_part(bare, '_', 1) END AS station,
       station IS NOT NULL AND NOT contains(stem, '_adcp_') AS usable
FROM paths JOIN forms ON regexp_matches(file_path, pattern)
