-- uses: archive_paths
WITH targets AS (
    SELECT profile_path, fields, make_date(2023, mm::INT, 1) AS first_day,
           format('{}/2023/{}/csv/sim_{}.csv', base, mm,
                  replace(stem, nullif(regexp_extract(stem, '_[0-9]{6}'), ''), '_2023' || mm)) AS out_path
    FROM archive_paths
    JOIN (SELECT file_path, list(field_name) AS fields FROM stored_profiles GROUP BY ALL) USING (file_path)
    WHERE kind = 'profile' AND yyyy = '2020'
)
SELECT profile_path,
       CASE WHEN out_path IS NULL THEN 'no_date'
            WHEN profile_path < max(profile_path) OVER (PARTITION BY out_path) THEN 'superseded'
            ELSE 'written' END AS status,
       out_path, if(status = 'written', 24 * day(last_day(first_day)), NULL) AS n_rows,
       if(status = 'written', list_unique(fields || ['datetime.1', 'time.1', 'time_wpm_20.1']), NULL)::INT AS n_fields,
       if(status = 'written', epoch(first_day), NULL)::BIGINT AS first_ts, first_ts + (n_rows - 1) * 3600 AS last_ts
FROM targets
