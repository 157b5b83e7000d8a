-- uses: current_readings
SELECT * FROM current_readings WHERE value IS NOT NULL
