SELECT incident_id, count(*) AS input_rows, min(row_no) AS kept_row_no,
       count(DISTINCT (
           dispatch_ts, start_ts, end_ts, crime_name1, city, state, latitude, longitude
       )) AS variants,
       arg_min(severity, row_no) AS kept_severity,
       arg_min(severity, list_position(['SEVERE', 'MODERATE', 'MINOR', 'UNKNOWN'], severity))
           AS worst_severity
FROM ({{export_rows}})
GROUP BY incident_id
HAVING count(*) >= 2
