SELECT city, severity, count(*) AS incidents FROM ({{export_incidents}}) GROUP BY ALL
