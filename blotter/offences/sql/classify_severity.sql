SELECT record_no, incident_id, crime_name1, severity FROM ({{labelled}})
