SELECT record_no, NULL::BIGINT AS row_no, incident_id, false AS replaced, dispatch_ts, start_ts,
       end_ts, crime_name1, city, state, latitude, longitude, place, block_address, remarks
FROM crime_incidents
UNION ALL
SELECT NULL, row_no, incident_id, row_no > first_row_no, dispatch_ts, start_ts,
       end_ts, crime_name1, city, state, latitude, longitude, place, block_address, remarks
FROM (SELECT *, min(row_no) OVER (PARTITION BY incident_id) AS first_row_no
      FROM ({{export_rows}})) AS sent
ANTI JOIN crime_incidents AS ours ON sent.incident_id IS NOT DISTINCT FROM ours.incident_id
WHERE batch_no NOT IN (17, 31)
QUALIFY row_no = min(row_no) OVER (PARTITION BY incident_id)
