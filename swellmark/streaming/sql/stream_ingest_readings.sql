-- uses: deliveries
SELECT reading_id, station, field_name, ts, value AS clean_value,
       floor(epoch(received_at))::BIGINT - ts AS delay_seconds,
       if(delay_seconds < 0, 'quarantine', 'accepted') AS destination
FROM deliveries
