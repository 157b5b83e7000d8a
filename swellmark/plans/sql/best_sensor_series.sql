-- uses: valid_readings
SELECT station, quantity, ts, sensor_no, value AS best_value, coalesce(release_flag = 1, false) AS released,
       (count(*) OVER (PARTITION BY station, quantity, ts))::INT AS n_candidates
FROM valid_readings
WHERE qc = 0 AND sensor_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, quantity, ts ORDER BY released DESC, sensor_no) = 1
