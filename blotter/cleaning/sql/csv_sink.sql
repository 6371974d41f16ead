SELECT * REPLACE (
    dispatch_ts::VARCHAR AS dispatch_ts, start_ts::VARCHAR AS start_ts, end_ts::VARCHAR AS end_ts,
    row_no::VARCHAR AS row_no, nullif(city, '') AS city,
    if(date_valid, 'True', 'False') AS date_valid)
FROM ({{clean_incidents}})
