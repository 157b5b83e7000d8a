-- uses: current_readings
SELECT station, ts, year_month, 1 + row_number() OVER (PARTITION BY station, year_month ORDER BY ts) AS line_no,
       strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M:%S') AS datetime_text,
       count(*)::INT AS n_columns, list(value ORDER BY field_name) AS cells
FROM (SELECT DISTINCT station, year_month, ts FROM current_readings)
JOIN (SELECT DISTINCT station, year_month, field_name FROM current_readings) USING (station, year_month)
LEFT JOIN current_readings USING (station, year_month, ts, field_name)
GROUP BY station, ts, year_month
