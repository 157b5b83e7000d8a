WITH times AS (
    SELECT station, ts, ts - lag(ts) OVER (PARTITION BY station ORDER BY ts) AS gap FROM readings GROUP BY station, ts
), numbered AS (
    SELECT station, ts, count(*) FILTER (gap > 7200) OVER (PARTITION BY station ORDER BY ts) AS session_no FROM times
)
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS n_times,
       count(DISTINCT field_name)::INT AS n_fields
FROM readings JOIN numbered USING (station, ts)
GROUP BY station, session_no
