SELECT row_no, sent.latitude AS raw_latitude, sent.longitude AS raw_longitude,
       cleaned.latitude, cleaned.longitude
FROM incident_export AS sent JOIN ({{export_rows}}) AS cleaned USING (row_no)
