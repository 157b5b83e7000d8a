WITH entries AS (
    SELECT file_path, field_name, unnest(parts) AS entry, generate_subscripts(parts, 1) AS place,
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf' AS number
    FROM (SELECT *, string_split(distrib_text[2:-2], ', ') AS parts FROM stored_profiles WHERE distrib_text LIKE '{%}')
), parsed AS (
    SELECT *, regexp_extract(entry, '(?s)^(.*): ', 1) AS written_key,
           if(regexp_full_match(split_part(entry, ': ', -1), number), split_part(entry, ': ', -1), NULL)::DOUBLE AS share
    FROM entries
), edges AS (
    SELECT *, least(1, coalesce(sum(share) OVER (PARTITION BY file_path, field_name ORDER BY place
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lower_edge
    FROM parsed
    QUALIFY bool_and(coalesce(share BETWEEN 0 AND 1, false)
                     AND regexp_full_match(written_key, number || '|nan|''[^'',]*'''))
            OVER (PARTITION BY file_path, field_name)
)
SELECT file_path, field_name, place::INT AS place,
       CASE WHEN written_key = 'nan' THEN 'null' WHEN written_key[1] = '''' THEN 'text' ELSE 'number' END AS key_kind,
       replace(nullif(written_key, 'nan'), '''', '') AS key_text, share, lower_edge,
       lead(lower_edge, 1, 1) OVER (PARTITION BY file_path, field_name ORDER BY place) AS upper_edge
FROM edges
