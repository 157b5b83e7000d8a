-- uses: fourier_sums
WITH peaks AS (
    SELECT file_path, pos, duration, min(k) FILTER (largest - amplitude <= 1e-9 * largest) AS peak_bin,
           min(k) FILTER (k > 0 AND largest_cycle > 1e-9 * largest
                          AND largest_cycle - amplitude <= 1e-9 * largest) AS cycle_bin
    FROM fourier_sums GROUP BY ALL
)
SELECT file_path, pos, field_name, peak_bin, if(peak_bin = 0, 'inf'::DOUBLE, duration / peak_bin) AS period_hours,
       cycle_bin, duration / cycle_bin AS cycle_hours
FROM (SELECT DISTINCT file_path, pos, field_name FROM cells WHERE NOT is_text)
LEFT JOIN peaks USING (file_path, pos)
