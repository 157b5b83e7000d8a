-- uses: cells, plan_generation_runs
WITH names AS (
    SELECT file_path AS path, 'stored' AS source, list(field_name) AS fields FROM stored_profiles GROUP BY ALL
    UNION ALL SELECT file_path, 'new', list(DISTINCT field_name) FROM cells GROUP BY ALL
), moments AS (
    SELECT file_path AS path, 'stored' AS source, field_name,
           list_bool_and([regexp_full_match(coalesce(x, ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND isfinite(try_cast(x AS DOUBLE)) FOR x IN [mean_text, stddev_text]])
               AND try_cast(stddev_text AS DOUBLE) >= 0 AS can_draw
    FROM stored_profiles
    UNION ALL SELECT file_path, 'new', field_name, arg_min(n_numbers, pos) > 1
    FROM (SELECT file_path, field_name, pos, count(num_value) AS n_numbers FROM cells GROUP BY ALL) GROUP BY ALL
), blanks AS (
    SELECT path, source, count(*) FILTER (
        NOT can_draw AND field_name NOT IN ('datetime.1', 'time.1', 'time_wpm_20.1')
        AND NOT ends_with(regexp_replace(field_name, '\.[^.]*$', ''), '_qc'))::INT AS n_blank_fields
    FROM moments GROUP BY ALL
), planned AS (
    SELECT plan.*, freq_hours, coalesce(source, 'new') AS source, coalesce(path, basis_file) AS path
    FROM plan_generation_runs AS plan JOIN validate_run_requests USING (request_id)
    LEFT JOIN names ON source = 'stored' AND path = profile_path
), written AS (
    SELECT request_id, out_path, source, n_rows::BIGINT AS n_rows,
           list_unique(fields || ['datetime.1', 'time.1', 'time_wpm_20.1'])::INT AS n_fields, n_blank_fields,
           epoch(make_date(out_path[-10:-7]::INT, out_path[-6:-5]::INT, 1))::BIGINT AS first_ts,
           first_ts + (n_rows - 1) * 3600 * freq_hours AS last_ts
    FROM planned JOIN names USING (path, source) JOIN blanks USING (path, source)
)
SELECT request_id, out_path, station, basis_file, coalesce(written.source, 'unavailable') AS profile_source,
       written.n_rows, n_fields, n_blank_fields, first_ts, last_ts
FROM planned LEFT JOIN written USING (request_id, out_path)
