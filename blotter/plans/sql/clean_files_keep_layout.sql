WITH given AS ({{accepted_headers}}), headers AS (
    FROM given
    UNION ALL
    SELECT file_no, 'Date_Valid', max(column_pos) + 1 FROM given
    GROUP BY file_no HAVING NOT bool_or(header = 'Date_Valid')
), raw AS ({{csv_scan}}), survivors AS (
    FROM ({{cleaned_values}}) JOIN ({{file_fields}}) USING (file_no, record_pos)
    QUALIFY record_pos = min(record_pos) OVER (PARTITION BY file_no, incident_id)
)
SELECT file_no, 0::BIGINT AS record_pos, column_pos::INT AS column_pos, header AS text_value,
       NULL::DOUBLE AS number_value
FROM headers
UNION ALL
SELECT file_no, written_pos, column_pos::INT,
       CASE header
           WHEN 'Dispatch Date / Time' THEN dispatch_ts::VARCHAR
           WHEN 'Start_Date_Time' THEN start_ts::VARCHAR
           WHEN 'End_Date_Time' THEN end_ts::VARCHAR
           WHEN 'City' THEN nullif(city, '')
           WHEN 'State' THEN state
           WHEN 'Date_Valid' THEN if(date_valid, 'True', 'False')
           WHEN 'Latitude' THEN NULL
           WHEN 'Longitude' THEN NULL
           ELSE if(fields[column_pos] NOT IN ({{missing_tokens}}), fields[column_pos], NULL)
       END,
       CASE header WHEN 'Latitude' THEN latitude WHEN 'Longitude' THEN longitude END
FROM (SELECT *, row_number() OVER (PARTITION BY file_no ORDER BY record_pos) AS written_pos
      FROM survivors)
JOIN headers USING (file_no)
