-- uses: current_readings
SELECT station, field_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings, value AS stuck_value,
       count(*) FILTER (qc > 0) AS n_flagged
FROM (
    SELECT *, row_number() OVER (PARTITION BY station, field_name ORDER BY ts)
            - row_number() OVER (PARTITION BY station, field_name, value ORDER BY ts) AS run
    FROM current_readings
)
WHERE value IS NOT NULL
GROUP BY station, field_name, value, run
HAVING count(*) >= 6
