-- uses: current_readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station, field_name ORDER BY ts) AS in_series,
           dense_rank() OVER (PARTITION BY station ORDER BY ts) AS in_station
    FROM current_readings
)
SELECT station, field_name, ts AS last_valid_ts, lead(ts) OVER series AS next_valid_ts,
       next_valid_ts - ts AS gap_seconds, lead(in_series) OVER series - in_series - 1 AS n_invalid,
       lead(in_station) OVER series = in_station + 1 AS station_silent
FROM numbered
WHERE value IS NOT NULL
WINDOW series AS (PARTITION BY station, field_name ORDER BY ts)
QUALIFY gap_seconds > 7200
