-- uses: valid_readings
SELECT b.station, b.quantity, b.sensor_no, b.ts, b.year_month,
       a.value AS first_sensor, b.value AS second_sensor, b.value - a.value AS plain,
       CASE WHEN ends_with(b.quantity, '_direction') AND NOT (plain >= -180 AND plain < 180)
            THEN plain - 360 * floor((plain + 180) / 360) ELSE plain END AS difference
FROM valid_readings a JOIN valid_readings b USING (station, quantity, ts)
WHERE a.sensor_no = 1 AND b.sensor_no > 1
