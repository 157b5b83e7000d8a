-- uses: filled_cells
WITH axes AS (
    SELECT file_path, max(row_no) AS n, (max(ts) FILTER (row_no = 2) - max(ts) FILTER (row_no = 1)) / 3600 AS gap
    FROM cells GROUP BY file_path HAVING gap > 0
), sums AS (
    SELECT file_path, pos, k::INT AS k, field_name, n * gap AS duration,
           sqrt(sum(filled_value * cos(2 * pi() * ((row_no - 1) * k % n) / n)) ** 2
              + sum(filled_value * sin(2 * pi() * ((row_no - 1) * k % n) / n)) ** 2) AS amplitude
    FROM filled_cells JOIN (SELECT *, unnest(range(n // 2 + 1)) AS k FROM axes) USING (file_path)
    WHERE filled_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, max(amplitude) OVER field AS largest, max(amplitude) FILTER (k > 0) OVER field AS largest_cycle
FROM sums
WINDOW field AS (PARTITION BY file_path, pos)
