SELECT file_path, pos, split_part(var_path, '.', -1) AS leaf,
       leaf || '.' || row_number() OVER (PARTITION BY file_path, leaf ORDER BY pos) AS field_name,
       (row_number() OVER (PARTITION BY file_path ORDER BY pos))::INT AS place
FROM field_catalog
