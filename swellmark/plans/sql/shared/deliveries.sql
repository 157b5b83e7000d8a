SELECT *,
       CASE WHEN raw_value BETWEEN -1e6 AND 1e34 AND raw_value <> -32767 THEN raw_value END AS value,
       make_timestamp(ts * 1000000) AS moment,
       strftime(moment, '%Y-%m') AS year_month,
       floor(ts / 3600)::BIGINT * 3600 AS hour_ts,
       regexp_replace(field_name, '\.[^.]*$', '') AS quantity,
       try_cast(regexp_extract(field_name, '\.([1-9][0-9]{0,8})$', 1) AS INT) AS sensor_no
FROM readings
QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
