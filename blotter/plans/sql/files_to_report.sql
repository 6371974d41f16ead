SELECT 1::BIGINT AS version_id, city, severity, coalesce(district, 'Unassigned') AS district,
       count(*) AS incidents, count(*) FILTER (date_valid) AS valid_incidents
FROM ({{file_incidents}}) LEFT JOIN cities USING (city)
GROUP BY ALL
