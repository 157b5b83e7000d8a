SELECT *,
       CASE WHEN regexp_full_match(COLUMNS('(.*)_text'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf')
            THEN COLUMNS('(.*)_text')::DOUBLE END AS "\1_number"
FROM stored_profiles
