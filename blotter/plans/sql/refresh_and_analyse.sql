WITH after_export AS (
    FROM crime_incidents
    UNION ALL BY NAME
    SELECT * EXCLUDE (severity), 0 AS record_no FROM ({{unseen_incidents}})
), after_files AS (
    FROM after_export
    UNION ALL BY NAME
    SELECT * EXCLUDE (severity), 0 AS record_no FROM ({{file_incidents}}) AS sent
    ANTI JOIN after_export AS ours ON sent.incident_id IS NOT DISTINCT FROM ours.incident_id
), log AS (SELECT coalesce(max(version_id), 0) AS highest FROM analysis_version)
SELECT highest + 1 AS version_id, results.*
FROM log, (WITH crime_incidents AS (FROM after_export) {{six_analyses}}) AS results
UNION ALL
SELECT highest + 2, results.*
FROM log, (WITH crime_incidents AS (FROM after_files) {{six_analyses}}) AS results
