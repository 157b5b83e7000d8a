-- uses: deliveries
SELECT station, field_name, hour_ts, count(*) AS n_readings, count(value) AS n_valid,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean
FROM (
    FROM deliveries WHERE received_at <= moment + INTERVAL 1 DAY
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station, field_name, ts)
)
GROUP BY ALL
