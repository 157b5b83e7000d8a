-- uses: cells, archive_paths
WITH chosen AS (
    SELECT *, if(profile_path IN (SELECT file_path FROM stored_profiles), 'stored', 'new') AS profile_source,
           make_date(2022, mm::INT, 1) AS first_day
    FROM archive_paths
    WHERE kind = 'observation' AND yyyy = '2020' AND usable AND file_path IN (SELECT file_path FROM csv_lines)
    QUALIFY file_path = min(file_path) OVER (PARTITION BY month_folder, station)
), names AS (
    SELECT file_path AS path, list(field_name) AS fields FROM stored_profiles GROUP BY ALL
    UNION ALL SELECT file_path, list(DISTINCT field_name) FROM cells GROUP BY ALL
)
SELECT format('{}/2022/{}/csv/simdata_{}_2022{}.csv', base, mm, station, mm) AS out_path,
       file_path AS basis_path, station, profile_source, 12 * day(last_day(first_day)) AS n_rows,
       list_unique(fields || ['datetime.1', 'time.1', 'time_wpm_20.1'])::INT AS n_fields,
       epoch(first_day)::BIGINT AS first_ts, first_ts + (n_rows - 1) * 7200 AS last_ts
FROM chosen JOIN names ON path = if(profile_source = 'stored', profile_path, file_path)
