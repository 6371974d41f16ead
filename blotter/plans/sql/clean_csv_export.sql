SELECT incident_id, dispatch_ts::VARCHAR AS dispatch_date_time,
       start_ts::VARCHAR AS start_date_time,
       end_ts::VARCHAR AS end_date_time, crime_name1, nullif(city, '') AS city, state, latitude,
       longitude, place, block_address, remarks, if(date_valid, 'True', 'False') AS date_valid
FROM ({{file_incidents}})
