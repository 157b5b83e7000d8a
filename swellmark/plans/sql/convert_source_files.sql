-- uses: source_variables
WITH absent AS (
    SELECT file_path, times, unnest(['time', 'time_wpm_20']) AS var_name FROM source_variables WHERE pos = 1
    EXCEPT SELECT file_path, times, var_name FROM source_variables
), fields AS (
    SELECT * REPLACE ((row_number() OVER (PARTITION BY file_path ORDER BY pos NULLS LAST, var_name))::INT AS pos),
           var_name || '.' || row_number() OVER (PARTITION BY file_path, var_name ORDER BY pos) AS field_name
    FROM (FROM source_variables UNION ALL BY NAME FROM absent)
)
SELECT file_path, row_no::INT AS row_no, pos, field_name, ts,
       nullif(CASE WHEN field_name = 'datetime.1' THEN NULL
                   WHEN field_name IN ('time.1', 'time_wpm_20.1') THEN ts
                   WHEN is_root THEN if(n_elements > 0, nums[1], 0)
                   WHEN n_elements <> len(times) THEN 0
                   WHEN len(chars) > 0 THEN NULL
                   ELSE nums[row_no] END, 'nan') AS num_value,
       CASE WHEN field_name = 'datetime.1' THEN strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M:%S')
            WHEN field_name IN ('time.1', 'time_wpm_20.1') THEN NULL
            WHEN len(chars) = len(times) THEN 'b''' || chars[row_no] || '''' END AS text_value
FROM (SELECT *, unnest(times) AS ts, generate_subscripts(times, 1) AS row_no FROM fields)
