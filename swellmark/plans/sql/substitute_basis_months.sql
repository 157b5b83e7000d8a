-- uses: basis_year_coverage
WITH gaps AS (
    SELECT base, station, basis_year, unnest(missing_months) AS month FROM basis_year_coverage WHERE is_best
), candidates AS (
    SELECT base, station, mm::INT AS month, yyyy::INT AS substitute_year, file_path AS substitute_path
    FROM file_listing JOIN archive_paths USING (file_path)
    WHERE kind = 'observation' AND usable AND NOT (starts_with(stem, 'simdata_') OR starts_with(stem, 'sim_'))
)
SELECT *
FROM gaps LEFT JOIN candidates USING (base, station, month)
QUALIFY row_number() OVER (PARTITION BY base, station, month
                           ORDER BY abs(substitute_year - basis_year), substitute_year DESC, substitute_path) = 1
