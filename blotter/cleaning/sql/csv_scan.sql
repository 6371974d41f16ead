WITH records AS (
    SELECT file_no, records[1] AS header, unnest(records[2:]) AS fields,
           generate_subscripts(records[2:], 1) AS record_pos
    FROM ({{file_records}})
    WHERE list_has_all(records[1], {{required_headers}})
), named AS (
    SELECT file_no, record_pos, map(header, list_transform(
        list_resize(fields, len(header)), lambda v: if(v IN ({{missing_tokens}}), NULL, v))) AS f
    FROM records
    WHERE len(fields) <= len(header)
)
SELECT file_no, record_pos, f['Incident ID'] AS incident_id,
       f['Dispatch Date / Time'] AS dispatch_date_time, f['Start_Date_Time'] AS start_date_time,
       f['End_Date_Time'] AS end_date_time, f['Crime Name1'] AS crime_name1, f['City'] AS city,
       f['State'] AS state, f['Latitude'] AS latitude, f['Longitude'] AS longitude,
       f['Place'] AS place, f['Block Address'] AS block_address, f['Remarks'] AS remarks
FROM named
