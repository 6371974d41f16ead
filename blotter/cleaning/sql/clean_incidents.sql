SELECT incident_id, row_no, dispatch_ts, start_ts, end_ts, crime_name1, city, state,
       latitude, longitude, place, block_address, remarks, date_valid
FROM ({{export_incidents}})
