WITH winners AS (
    SELECT * FROM ({{export_rows}})
    WHERE incident_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY incident_id)
), merged AS (
    SELECT record_no, if(record_no IS NULL, 'inserted', 'updated') AS outcome, winners.*
    FROM winners LEFT JOIN crime_incidents USING (incident_id)
    UNION ALL BY NAME
    SELECT 'kept' AS outcome, * FROM crime_incidents ANTI JOIN winners USING (incident_id)
)
SELECT record_no, incident_id, row_no, outcome, dispatch_ts, start_ts, end_ts, crime_name1, city,
       state, latitude, longitude, place, block_address, remarks
FROM merged
