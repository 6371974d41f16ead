SELECT row_no, sent.city AS raw_city, sent.state AS raw_state,
       coalesce(known.city, 'UNKNOWN') AS city, coalesce(known.state, 'MD') AS state
FROM incident_export AS sent JOIN ({{export_text}}) AS known USING (row_no)
