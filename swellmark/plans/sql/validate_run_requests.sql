WITH parsed AS (
    SELECT *, string_split(basis_path, '/') AS segments,
           if(regexp_full_match(output_years, ' *[0-9]+ *(- *[0-9]+ *)*'), string_split(output_years, '-'), NULL)
               ::DOUBLE[] AS years,
           if(regexp_full_match(output_months, ' *[0-9]+ *(- *[0-9]+ *)*'), string_split(output_months, '-'), NULL)
               ::DOUBLE[] AS months,
           try_cast(regexp_extract(num_stations, '^ *([0-9]+) *$', 1) AS DOUBLE) AS stations,
           try_cast(regexp_extract(data_freq, '^([0-9]+)( |$)', 1) AS DOUBLE) AS hours
    FROM run_requests
), checked AS MATERIALIZED (
    SELECT *, CASE WHEN (basis_path IN (SELECT file_path FROM file_listing) AND len(segments) >= 5) IS NOT TRUE
                       THEN 'basis_path'
                   WHEN (list_min(years) >= 1000 AND list_max(years) <= 9999) IS NOT TRUE THEN 'output_years'
                   WHEN (list_min(months) >= 1 AND list_max(months) <= 12) IS NOT TRUE THEN 'output_months'
                   WHEN (stations BETWEEN 1 AND 10000000) IS NOT TRUE THEN 'num_stations'
                   WHEN (csv_folder <> '') IS NOT TRUE THEN 'csv_folder'
                   WHEN (hours BETWEEN 1 AND 24) IS NOT TRUE THEN 'data_freq' END AS error
    FROM parsed
)
SELECT request_id, error, array_to_string(segments[:-5], '/') AS base, segments[-4] AS basis_year,
       list_min(years)::INT AS first_year, list_max(years)::INT AS last_year,
       list_min(months)::INT AS first_month, list_max(months)::INT AS last_month,
       stations::INT AS n_stations, hours::INT AS freq_hours, csv_folder, coalesce(rtrim(sim_prefix, '_'), '') AS prefix
FROM checked WHERE error IS NULL
UNION ALL BY NAME
SELECT request_id, error FROM checked WHERE error IS NOT NULL
