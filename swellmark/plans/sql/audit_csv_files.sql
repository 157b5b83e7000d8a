-- uses: line_kinds
WITH timed AS (
    SELECT *, if(kind = 'data', cells[1], NULL)::BIGINT AS ts,
           ts - lag(ts) OVER (PARTITION BY file_path, kind ORDER BY line_no) AS gap
    FROM line_kinds
)
SELECT file_path, (max(len(header)) - 1)::INT AS n_fields, count(ts) AS n_rows,
       count(ts) FILTER (len(cells) < len(header)) AS n_short,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'rejected') AS n_rejected,
       count(ts) - count(DISTINCT ts) AS n_repeated_ts, min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (gap < 0) AS n_backward, any_value(gap ORDER BY line_no) / 3600 AS first_gap_hours,
       first(gap ORDER BY n_equal DESC, gap) FILTER (gap > 0) / 3600 AS usual_gap_hours
FROM (SELECT *, count(*) OVER (PARTITION BY file_path, gap) AS n_equal FROM timed)
GROUP BY file_path
