SELECT row_no, latitude AS raw_latitude, longitude AS raw_longitude,
       point[1] AS latitude, point[2] AS longitude
FROM (SELECT *, {{parsed_position}} AS point FROM incident_export)
