-- uses: deliveries
SELECT *
FROM deliveries
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station, field_name, ts)
