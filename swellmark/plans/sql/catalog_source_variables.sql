-- uses: source_variables
SELECT file_path, pos, var_path,
       leaf || '.' || row_number() OVER (PARTITION BY file_path, leaf ORDER BY pos) AS field_name,
       len(times)::INT AS n_times, n_elements,
       CASE WHEN field_name IN ('datetime.1', 'time.1', 'time_wpm_20.1') THEN 'time'
            WHEN is_root THEN if(n_elements > 0, 'first_element', 'zero_filled')
            ELSE if(n_elements = n_times, 'aligned', 'zero_filled') END AS fate
FROM (SELECT *, split_part(var_path, '.', -1) AS leaf FROM source_variables)
