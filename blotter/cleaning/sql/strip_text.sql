SELECT row_no, city AS raw_city, if(city IN ({{missing_tokens}}), NULL, {{stripped_city}}) AS city
FROM incident_export
