-- uses: twin_pairs
SELECT station, quantity, sensor_no, year_month, count(*) AS n_pairs, avg(difference) AS bias,
       sqrt(avg(difference ** 2)) AS rms_difference, max(abs(difference)) AS max_difference
FROM twin_pairs
GROUP BY ALL
