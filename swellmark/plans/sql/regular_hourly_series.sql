-- uses: hourly_values
WITH grid AS (
    SELECT station, field_name, unnest(range(min(hour_ts), max(hour_ts) + 1, 3600)) AS hour_ts
    FROM hourly_values GROUP BY station, field_name
)
SELECT g.*, if(a.hour_ts = g.hour_ts, a.n_values, 0) AS n_values,
       a.value + (b.value - a.value) * (g.hour_ts - a.hour_ts) / greatest(b.hour_ts - a.hour_ts, 1) AS hour_value
FROM grid g
ASOF JOIN hourly_values a ON a.station = g.station AND a.field_name = g.field_name AND a.hour_ts <= g.hour_ts
ASOF JOIN hourly_values b ON b.station = g.station AND b.field_name = g.field_name AND b.hour_ts >= g.hour_ts
