-- uses: hourly_values
SELECT station, a.field_name AS field_a, b.field_name AS field_b, count(*) AS n_hours,
       CASE WHEN max(a.value) - min(a.value) > 1e-9 AND max(b.value) - min(b.value) > 1e-9
            THEN corr(a.value, b.value) END AS correlation
FROM hourly_values a JOIN hourly_values b USING (station, hour_ts)
WHERE a.field_name < b.field_name
GROUP BY ALL
