WITH files AS (
    SELECT *,
           8 - len(list_intersect(coalesce(records[1], []), {{required_headers}}))::INT AS lacks
    FROM ({{file_records}})
)
SELECT file_no,
       CASE WHEN len(files.records) = 0 THEN 'empty' WHEN lacks > 0 THEN 'rejected'
            ELSE 'accepted' END AS status,
       lacks AS missing_headers,
       len(files.records[2:]) AS records,
       len([r FOR r IN files.records IF len(r) < len(files.records[1])]) AS short_records,
       len([r FOR r IN files.records IF len(r) > len(files.records[1])]) AS long_records,
       nullif(min(file_no) OVER (PARTITION BY csv_text), file_no) AS copy_of
FROM files
