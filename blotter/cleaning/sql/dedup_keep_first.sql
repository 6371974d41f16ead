SELECT * FROM ({{export_text}}) QUALIFY row_no = min(row_no) OVER (PARTITION BY incident_id)
