-- uses: fourier_sums
SELECT file_path, pos, k, field_name, k / duration AS cycles_per_hour,
       if(amplitude < 1e-9 * largest, 0, amplitude) AS amplitude
FROM fourier_sums
