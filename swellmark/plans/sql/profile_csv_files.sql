-- uses: field_statistics, dominant_periods
-- All columns but distrib, whose numbers each engine prints in its own way.
SELECT field_statistics.*, period_hours AS fft_hours
FROM field_statistics LEFT JOIN dominant_periods USING (file_path, pos)
