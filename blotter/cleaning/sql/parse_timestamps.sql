SELECT row_no, dispatch_date_time AS raw_dispatch_date_time,
       start_date_time AS raw_start_date_time, end_date_time AS raw_end_date_time,
       times[1] AS dispatch_date_time, times[2] AS start_date_time, times[3] AS end_date_time
FROM (SELECT *, {{parsed_times}} AS times FROM incident_export)
