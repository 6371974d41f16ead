-- The first row of each incident of the export, cleaned and labelled.
SELECT * FROM ({{export_rows}})
QUALIFY row_no = min(row_no) OVER (PARTITION BY incident_id)
