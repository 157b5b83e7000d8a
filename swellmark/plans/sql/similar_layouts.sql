-- uses: field_lists
WITH layouts AS (
    SELECT list_sort(fields) AS fields, min(file_path) AS layout, count(*) AS n_files FROM field_lists GROUP BY ALL
)
SELECT a.layout AS layout_a, b.layout AS layout_b, len(list_intersect(a.fields, b.fields))::INT AS n_shared,
       n_shared / (len(a.fields) + len(b.fields) - n_shared) AS jaccard, a.n_files AS n_files_a, b.n_files AS n_files_b
FROM layouts a JOIN layouts b ON a.layout < b.layout
WHERE jaccard >= 0.9
