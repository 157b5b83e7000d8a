-- uses: stored_numbers, archive_paths, parse_stored_distributions
WITH kinds AS (
    SELECT *, data_type IS DISTINCT FROM 'object' AS is_numeric,
           CASE WHEN field_name IN ('datetime.1', 'time.1', 'time_wpm_20.1') THEN 'time'
                WHEN ends_with(regexp_replace(field_name, '\.[^.]*$', ''), '_qc') THEN 'flag' ELSE 'normal' END AS kind
    FROM stored_numbers
)
SELECT file_path, field_name, station, year_month, kinds.kind,
       CASE kinds.kind WHEN 'time' THEN true WHEN 'flag' THEN place IS NOT NULL
            ELSE coalesce(isfinite(mean_number) AND isfinite(stddev_number) AND stddev_number >= 0, false)
       END AS can_draw,
       if(is_numeric, min_number, NULL) AS min_num, if(is_numeric, max_number, NULL) AS max_num,
       mean_number AS mean, stddev_number AS stddev, median_number AS median,
       if(is_numeric, mode_number, NULL) AS mode_num, autocorr_number AS autocorr, fft_number AS fft_hours
FROM kinds
LEFT JOIN (FROM archive_paths WHERE kind = 'profile') USING (file_path)
LEFT JOIN (FROM parse_stored_distributions WHERE place = 1) USING (file_path, field_name)
