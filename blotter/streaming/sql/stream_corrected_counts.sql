SELECT city, severity, count(*) AS incidents
FROM (SELECT * FROM ({{export_rows}})
      WHERE incident_id IS NOT NULL
      QUALIFY row_no = max(row_no) OVER (PARTITION BY incident_id))
GROUP BY ALL
