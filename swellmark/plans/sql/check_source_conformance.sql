-- uses: catalog_source_variables, exemplar_names
WITH counted AS (
    SELECT file_path, count(*)::INT AS n_fields, (SELECT count(*) FROM exemplar_names)::INT AS n_standard,
           count(exemplar_position)::INT AS n_matched,
           coalesce(sum(abs(pos - exemplar_position)), 0)::BIGINT AS order_deviation
    FROM catalog_source_variables LEFT JOIN exemplar_names USING (field_name)
    GROUP BY file_path
)
SELECT file_path, n_fields, n_standard, n_matched, 100 * n_matched / nullif(n_standard, 0) AS pct_matched,
       order_deviation, order_deviation / nullif(n_matched, 0) AS avg_deviation,
       n_standard - n_matched AS n_missing, n_fields - n_matched AS n_nonstandard
FROM counted
