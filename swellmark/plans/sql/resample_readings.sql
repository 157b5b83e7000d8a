-- uses: valid_readings
WITH buckets AS (
    SELECT station, field_name, freq_hours, floor(ts / (freq_hours * 3600))::BIGINT * freq_hours * 3600 AS bucket_ts,
           count(*) AS n_values, min(value) AS min_value, max(value) AS max_value, avg(value) AS plain,
           avg(sin(radians(value))) AS east, avg(cos(radians(value))) AS north
    FROM (SELECT *, unnest([1, 2, 4, 6, 8, 12, 24]) AS freq_hours FROM valid_readings)
    GROUP BY ALL
)
SELECT * EXCLUDE (plain, east, north),
       CASE WHEN NOT contains(field_name, '_direction.') THEN plain
            WHEN sqrt(east ** 2 + north ** 2) >= 1e-6 THEN round(degrees(atan2(east, north)) + 360, 6) % 360 END AS mean
FROM buckets
