-- uses: current_readings
WITH steps AS (
    SELECT station, field_name, coalesce(qc, -32767) AS from_qc,
           lead(from_qc) OVER (PARTITION BY station, field_name ORDER BY ts) AS to_qc
    FROM current_readings
)
SELECT field_name, from_qc, to_qc, count(*) AS n_transitions, count(DISTINCT station) AS n_stations,
       count(*) / sum(count(*)) OVER (PARTITION BY field_name, from_qc) AS probability
FROM steps
WHERE to_qc IS NOT NULL
GROUP BY field_name, from_qc, to_qc
