-- Each header of each archived file that has the required ones, with its position.
SELECT file_no, unnest(records[1]) AS header, generate_subscripts(records[1], 1) AS column_pos
FROM ({{file_records}})
WHERE list_has_all(records[1], {{required_headers}})
