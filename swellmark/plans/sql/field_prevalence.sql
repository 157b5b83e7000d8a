-- uses: catalog_names, exemplar_names
SELECT field_name, count(file_path) AS n_files,
       count(file_path) / (SELECT nullif(count(DISTINCT file_path), 0) FROM field_catalog) AS file_share,
       min(place) AS min_position, median(place) AS median_position, max(place) AS max_position, exemplar_position
FROM catalog_names FULL JOIN exemplar_names USING (field_name)
GROUP BY field_name, exemplar_position
