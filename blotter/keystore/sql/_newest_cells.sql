-- The bulk-load cells, apart from the text of their row key.
WITH puts AS (
    SELECT *,
           unnest(['dispatch_ts', 'end_ts', 'crime_name1', 'state', 'place', 'block_address',
                   'remarks', 'latitude', 'longitude']) AS qualifier,
           unnest([strftime(dispatch_ts, '%Y-%m-%d %H:%M:%S'),
                   strftime(end_ts, '%Y-%m-%d %H:%M:%S'),
                   crime_name1, state, place, block_address, remarks]) AS text_value,
           unnest([NULL, NULL, NULL, NULL, NULL, NULL, NULL, latitude, longitude]) AS number_value
    FROM crime_incidents
)
SELECT city, start_ts, incident_id, qualifier, text_value, number_value, loaded_at AS cell_ts
FROM puts
WHERE text_value IS NOT NULL OR number_value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY city, start_ts, incident_id, qualifier ORDER BY loaded_at DESC, record_no DESC)
