SELECT DISTINCT lookup_id, record_no, ours.incident_id, ours.city, ours.start_ts,
       crime_name1, block_address
FROM lookup_requests AS asked
JOIN crime_incidents AS ours ON ours.city = asked.city
    AND ours.start_ts IS NOT DISTINCT FROM asked.start_ts
    AND ours.incident_id IS NOT DISTINCT FROM asked.incident_id
