SELECT row_no, city AS raw_city, if(city IN ({{missing_tokens}}), NULL, {{titled_city}}) AS city
FROM incident_export
