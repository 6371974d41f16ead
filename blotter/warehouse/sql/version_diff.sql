WITH ends AS (
    SELECT min(version_id) AS old_version, arg_min(created_at, version_id) AS old_at,
           max(version_id) AS new_version, arg_max(created_at, version_id) AS new_at
    FROM ({{latest_versions}})
)
SELECT city, month, severity, old_version, new_version,
       count(*) FILTER (loaded_at <= old_at) AS old_incidents,
       count(*) FILTER (loaded_at <= new_at) AS new_incidents
FROM ({{labelled}}), ends
GROUP BY ALL
HAVING old_incidents <> new_incidents
