-- uses: cells
WITH sides AS (
    SELECT *, max(known) OVER (PARTITION BY file_path, pos ORDER BY row_no) AS a,
           min(known) OVER (PARTITION BY file_path, pos ORDER BY row_no DESC) AS b
    FROM (SELECT *, CASE WHEN num_value IS NOT NULL THEN {'i': row_no, 'x': num_value} END AS known FROM cells)
    WHERE NOT is_text
)
SELECT *, coalesce(num_value, a.x + (b.x - a.x) * (row_no - a.i) / (b.i - a.i), a.x, b.x) AS filled_value,
       CASE WHEN a IS NULL AND b IS NULL THEN 'none' WHEN a IS NULL THEN 'leading'
            WHEN b IS NULL THEN 'trailing' ELSE 'between' END AS fill_kind
FROM sides
