SELECT incident_id, row_no, city, severity,
       date_diff('second', start_ts, dispatch_ts) AS delay_seconds, target_seconds
FROM ({{export_rows}}) JOIN targets USING (severity)
WHERE incident_id IS NOT NULL AND delay_seconds > target_seconds
QUALIFY row_no = min(row_no) OVER (PARTITION BY incident_id)
