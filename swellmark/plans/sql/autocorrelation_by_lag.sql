-- uses: hourly_values
SELECT station, field_name, ((a.hour_ts - b.hour_ts) // 3600)::INT AS lag_hours, count(*) AS n_pairs,
       CASE WHEN max(a.value) - min(a.value) > 1e-9 AND max(b.value) - min(b.value) > 1e-9
            THEN corr(a.value, b.value) END AS autocorr
FROM hourly_values a JOIN hourly_values b USING (station, field_name)
WHERE a.hour_ts - b.hour_ts BETWEEN 3600 AND 86400
GROUP BY ALL
