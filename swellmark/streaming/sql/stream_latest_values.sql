-- uses: current_readings
SELECT station, field_name, ts, reading_id, value AS clean_value, qc, min(ts) OVER sensor AS first_ts
FROM current_readings
WINDOW sensor AS (PARTITION BY station, field_name)
QUALIFY ts = max(ts) OVER sensor
