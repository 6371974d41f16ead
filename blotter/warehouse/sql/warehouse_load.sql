SELECT * EXCLUDE (row_no), year(start_ts)::INT AS start_year FROM ({{clean_incidents}})
