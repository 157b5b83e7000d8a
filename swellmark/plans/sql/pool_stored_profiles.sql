-- uses: stored_numbers, archive_paths
WITH chosen AS (
    SELECT *, num_values - num_nulls AS n, if(isfinite(stddev_number), stddev_number, 0) AS sd
    FROM stored_numbers JOIN archive_paths USING (file_path)
    WHERE kind = 'profile' AND usable
    QUALIFY file_path = min(file_path) OVER (PARTITION BY month_folder, station)
), months AS (
    SELECT *, sum(n * mean_number) OVER pool / sum(n) OVER pool AS pooled
    FROM chosen WHERE isfinite(mean_number) AND n > 0
    WINDOW pool AS (PARTITION BY base, station, yyyy, field_name)
)
SELECT base, station, yyyy::INT AS basis_year, field_name, count(*)::INT AS n_months, sum(n)::BIGINT AS n_values,
       min(pooled) AS mean,
       sqrt(sum((n - 1) * sd ** 2 + n * (mean_number - pooled) ** 2) / nullif(sum(n) - 1, 0)) AS stddev,
       min(min_number) FILTER (isfinite(min_number)) AS min_num,
       max(max_number) FILTER (isfinite(max_number)) AS max_num
FROM months
GROUP BY ALL
