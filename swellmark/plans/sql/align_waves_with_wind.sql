-- uses: valid_readings
SELECT wave.station, wave.ts, wave.value AS wave_height,
       speed.ts AS wind_ts, speed.value AS wind_speed, direction.value AS wind_direction
FROM (FROM valid_readings WHERE field_name = 'significant_wave_height.1') wave
LEFT JOIN (FROM valid_readings WHERE field_name = 'wind_speed.1') speed
    ON speed.station = wave.station AND speed.ts BETWEEN wave.ts - 3600 AND wave.ts
LEFT JOIN (FROM valid_readings WHERE field_name = 'wind_direction.1') direction
    ON direction.station = wave.station AND direction.ts = speed.ts
QUALIFY row_number() OVER (PARTITION BY wave.station, wave.ts ORDER BY speed.ts DESC) = 1
