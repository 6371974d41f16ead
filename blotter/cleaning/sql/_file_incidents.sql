-- The first record of each incident of the archived files, cleaned and labelled.
WITH raw AS ({{csv_scan}})
SELECT * FROM ({{cleaned_values}})
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY file_no, record_pos) = 1
