WITH compared AS (
    SELECT record_no, row_no, incident_id, concat_ws(',',
        if(ours.dispatch_ts IS DISTINCT FROM sent.dispatch_ts, 'dispatch_ts', NULL),
        if(ours.start_ts IS DISTINCT FROM sent.start_ts, 'start_ts', NULL),
        if(ours.end_ts IS DISTINCT FROM sent.end_ts, 'end_ts', NULL),
        if(ours.crime_name1 IS DISTINCT FROM sent.crime_name1, 'crime_name1', NULL),
        if(ours.city IS DISTINCT FROM sent.city, 'city', NULL),
        if(ours.state IS DISTINCT FROM sent.state, 'state', NULL),
        if(ours.latitude IS DISTINCT FROM sent.latitude, 'latitude', NULL),
        if(ours.longitude IS DISTINCT FROM sent.longitude, 'longitude', NULL)) AS differences
    FROM crime_incidents AS ours FULL JOIN ({{export_incidents}}) AS sent USING (incident_id)
)
SELECT record_no, row_no, incident_id,
       CASE WHEN record_no IS NULL THEN 'new' WHEN row_no IS NULL THEN 'stored_only'
            WHEN differences = '' THEN 'same' ELSE 'changed' END AS status,
       if(status = 'changed', differences, NULL) AS changed_columns
FROM compared
