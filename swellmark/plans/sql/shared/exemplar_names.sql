SELECT split_part(var_path, '.', -1) AS leaf,
       leaf || '.' || row_number() OVER (PARTITION BY leaf ORDER BY pos) AS field_name,
       (row_number() OVER (ORDER BY pos))::INT AS exemplar_position
FROM exemplar_fields
