-- uses: validate_run_requests
WITH months AS (
    SELECT *, lpad(month_no::VARCHAR, 2, '0') AS mm, concat_ws('/', base, basis_year, mm) AS month_folder
    FROM (SELECT *, unnest(range(first_month, last_month + 1)) AS month_no FROM validate_run_requests)
), listed AS (
    SELECT file_path, split_part(file_path, '/', -1) AS name, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
           regexp_replace(regexp_replace(regexp_replace(name, '^simdata_', ''), '^sim_', ''), '^NDBC_', '') AS bare,
           split_part(bare, '_', 1) AS station
    FROM file_listing
    WHERE contains(bare, '_') AND NOT contains(name, '_adcp_')
), firsts AS (
    SELECT *, month_folder || '/analysis/analysis_' || name AS profile_path
    FROM months JOIN listed ON folder = month_folder || '/' || csv_folder
    QUALIFY name = min(name) OVER (PARTITION BY request_id, mm, station)
), kept AS (
    FROM firsts QUALIFY row_number() OVER (PARTITION BY request_id, mm ORDER BY name) <= n_stations
)
SELECT request_id,
       format('{}/{}/{}/{}/{}_{}_{}{}.csv', base, year_no, mm, csv_folder, prefix, station, year_no, mm) AS out_path,
       station, file_path AS basis_file, profile_path,
       profile_path IN (SELECT file_path FROM file_listing) AS has_profile,
       (24 * day(last_day(make_date(2023, month_no, 1))) // freq_hours)::INT AS n_rows
FROM (SELECT *, unnest(range(first_year, last_year + 1)) AS year_no FROM kept)
