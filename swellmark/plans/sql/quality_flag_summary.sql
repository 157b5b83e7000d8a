-- uses: current_readings
SELECT station, field_name, year_month, count(*) AS n_readings, count(*) FILTER (qc = 0) AS n_good,
       count(*) FILTER (qc > 0) AS n_flagged, count(*) FILTER (qc = -9) AS n_unreported,
       n_readings - n_good - n_flagged - n_unreported AS n_unknown, count(*) FILTER (release_flag = 1) AS n_released,
       count(*) FILTER (qc = 0 AND value IS NULL OR qc = -9 AND value IS NOT NULL) AS n_contradictory,
       any_value(if(detail_qc LIKE 'b''%''', detail_qc[3:-2], detail_qc) ORDER BY n_equal DESC, detail_qc)
           FILTER (qc > 0) AS top_detail
FROM (
    SELECT *, count(*) OVER (PARTITION BY station, field_name, year_month, qc > 0, detail_qc) AS n_equal
    FROM current_readings
)
GROUP BY station, field_name, year_month
