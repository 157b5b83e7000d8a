-- uses: catalog_names, exemplar_names
WITH compared AS (
    SELECT file_path, list(field_name ORDER BY pos) AS fields,
           (SELECT coalesce(list(field_name ORDER BY exemplar_position), []) FROM exemplar_names) AS standard,
           count(exemplar_position)::INT AS n_matched, (count(*) FILTER (place <> exemplar_position))::INT AS n_moved,
           coalesce(sum(abs(place - exemplar_position)), 0)::BIGINT AS order_deviation
    FROM catalog_names LEFT JOIN exemplar_names USING (field_name)
    GROUP BY file_path
)
SELECT file_path, [f FOR f IN standard IF NOT list_contains(fields, f)] AS missing_fields,
       [f FOR f IN fields IF NOT list_contains(standard, f)] AS nonstandard_fields,
       n_matched, n_moved, order_deviation, fields = standard AS conforms
FROM compared
