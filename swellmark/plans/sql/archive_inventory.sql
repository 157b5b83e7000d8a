-- uses: archive_paths
SELECT coalesce(base, '') AS base, coalesce(kind, 'other') AS kind, period, count(*) AS n_files,
       count(DISTINCT station) AS n_stations, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes = 0) AS n_empty, count(*) - count(size_bytes) AS n_unsized
FROM (SELECT *, unnest([year_month, yyyy, 'all']) AS period FROM file_listing LEFT JOIN archive_paths USING (file_path))
WHERE period IS NOT NULL
GROUP BY ALL
