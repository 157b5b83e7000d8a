-- uses: deliveries
SELECT station, field_name, ts, reading_id, value AS clean_value, qc, detail_qc, release_flag,
       count(*) OVER same_key > 1 AS corrected
FROM deliveries
WINDOW same_key AS (PARTITION BY station, field_name, ts)
QUALIFY reading_id = max(reading_id) OVER same_key
