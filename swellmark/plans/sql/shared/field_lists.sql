-- uses: catalog_names
SELECT file_path, list(field_name ORDER BY pos) AS fields FROM catalog_names GROUP BY file_path
