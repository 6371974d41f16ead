WITH headers AS (
    FROM ({{accepted_headers}})
    WHERE NOT list_contains({{required_headers}}, header)
      AND header NOT IN ('Crime Name1', 'Place', 'Block Address', 'Remarks')
    QUALIFY column_pos = min(column_pos) OVER (PARTITION BY file_no, header)
), final_rows AS (
    SELECT NULL::BIGINT AS file_no, NULL::VARCHAR[] AS fields FROM crime_incidents
    UNION ALL
    SELECT file_no, fields FROM ({{file_incidents}}) AS sent
    JOIN ({{file_fields}}) USING (file_no, record_pos)
    ANTI JOIN crime_incidents AS ours ON sent.incident_id IS NOT DISTINCT FROM ours.incident_id
)
SELECT header,
       if(fields[column_pos] NOT IN ({{missing_tokens}}), fields[column_pos], NULL) AS value,
       first_file_no, count(*) AS incidents
FROM (SELECT header, min(file_no) AS first_file_no FROM headers GROUP BY header)
CROSS JOIN final_rows LEFT JOIN headers USING (header, file_no)
GROUP BY ALL
