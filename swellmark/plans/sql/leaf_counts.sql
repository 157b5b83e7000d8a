-- uses: catalog_names, exemplar_names
SELECT file_path, leaf, count(*)::INT AS n_occurrences, min(pos) AS first_pos, max(pos) AS last_pos,
       (SELECT count(*) FROM exemplar_names e WHERE e.leaf = c.leaf)::INT AS n_in_exemplar
FROM catalog_names c
GROUP BY file_path, leaf
