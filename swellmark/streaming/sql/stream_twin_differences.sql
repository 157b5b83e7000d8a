-- uses: twin_pairs
SELECT station, quantity, ts, first_sensor, second_sensor, difference FROM twin_pairs WHERE sensor_no = 2
