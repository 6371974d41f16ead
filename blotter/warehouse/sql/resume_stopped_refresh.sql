WITH appended AS (
    SELECT severity,
           1 + (received_at >= '2023-07-01')::INT + (received_at >= '2025-01-01')::INT AS run_no
    FROM ({{export_rows}})
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY run_no, row_no) = 1
)
SELECT version_id, severity, count(*) AS incidents, count(*) FILTER (run_no = version_id) AS added
FROM (SELECT *, unnest(range(run_no, 4)) AS version_id FROM appended)
GROUP BY ALL
