-- The cleaned incidents of the export whose id is not stored; null equals null.
SELECT * FROM ({{export_incidents}}) AS sent
ANTI JOIN crime_incidents AS ours ON sent.incident_id IS NOT DISTINCT FROM ours.incident_id
