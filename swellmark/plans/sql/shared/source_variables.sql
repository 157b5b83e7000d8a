WITH files AS (
    SELECT * REPLACE (coalesce(times, []) AS times) FROM source_files WHERE ends_with(file_path, '.nc')
), payloads AS (
    SELECT file_path, unnest(payloads) AS payload, generate_subscripts(payloads, 1) AS p FROM files
), sensors AS (
    SELECT file_path, p, payload.payload_name, unnest(payload.sensors) AS sensor,
           generate_subscripts(payload.sensors, 1) AS s
    FROM payloads
), variables AS (
    SELECT file_path, 0 AS p, 0 AS v, 'base0.base1' AS parent, 'datetime' AS var_name, times::DOUBLE[] AS nums
    FROM files
    UNION ALL BY NAME
    SELECT file_path, 0 AS p, generate_subscripts(root_vars, 1) AS v, 'base0.base1' AS parent,
           unnest(root_vars, max_depth := 2)
    FROM files
    UNION ALL BY NAME
    SELECT file_path, p, s, generate_subscripts(sensor.vars, 1) AS v,
           concat(payload_name, '.', sensor.sensor_name) AS parent, unnest(sensor.vars, max_depth := 2)
    FROM sensors
)
SELECT file_path, times, var_name, nums, chars, parent || '.' || var_name AS var_path, p = 0 AS is_root,
       (row_number() OVER (PARTITION BY file_path ORDER BY p, s, v))::INT AS pos,
       coalesce(nullif(len(chars), 0), len(nums), 0)::INT AS n_elements
FROM variables JOIN files USING (file_path)
WHERE var_name IS NOT NULL
