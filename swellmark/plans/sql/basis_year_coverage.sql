-- uses: archive_paths
WITH years AS (
    SELECT base, station, yyyy::INT AS basis_year, count(*) AS n_files, list(DISTINCT mm::INT) AS months,
           count(*) FILTER (starts_with(stem, 'simdata_') OR starts_with(stem, 'sim_')) AS n_synthetic
    FROM file_listing JOIN archive_paths USING (file_path)
    WHERE kind = 'observation' AND usable
    GROUP BY ALL
)
SELECT base, station, basis_year, n_files, len(months)::INT AS n_months,
       [m::INT FOR m IN range(1, 13) IF NOT list_contains(months, m)] AS missing_months, n_synthetic,
       row_number() OVER (PARTITION BY base, station ORDER BY len(months) DESC, basis_year DESC) = 1 AS is_best
FROM years
