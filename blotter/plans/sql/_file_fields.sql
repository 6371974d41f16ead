-- The fields of each record of the archived files; the header is record 0.
SELECT file_no, generate_subscripts(records, 1) - 1 AS record_pos, unnest(records) AS fields
FROM ({{file_records}})
