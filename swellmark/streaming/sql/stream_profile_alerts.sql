-- uses: deliveries, stored_numbers, archive_paths
WITH baselines AS (
    SELECT station, field_name, mm::INT AS month_no, profile_path, mean_number, stddev_number
    FROM stored_numbers JOIN archive_paths USING (file_path)
    WHERE kind = 'profile' AND isfinite(mean_number) AND isfinite(stddev_number) AND stddev_number > 0
    QUALIFY row_number() OVER (PARTITION BY station, field_name, mm ORDER BY yyyy DESC, file_path) = 1
)
SELECT reading_id, station, field_name, ts, raw_value, profile_path, (value - mean_number) / stddev_number AS z_score
FROM deliveries JOIN baselines USING (station, field_name)
WHERE month(moment) = month_no AND abs(z_score) > 3
