SELECT file_no, count(*) AS records, count(*) FILTER (appearance = 1) AS new_incidents
FROM (SELECT file_no, row_number() OVER (PARTITION BY incident_id ORDER BY file_no) AS appearance
      FROM ({{csv_scan}}))
GROUP BY file_no
