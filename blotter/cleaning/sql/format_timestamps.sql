SELECT * REPLACE (
    strftime(dispatch_date_time, '%Y-%m-%d %H:%M:%S') AS dispatch_date_time,
    strftime(start_date_time, '%Y-%m-%d %H:%M:%S') AS start_date_time,
    strftime(end_date_time, '%Y-%m-%d %H:%M:%S') AS end_date_time)
FROM ({{parse_timestamps}})
