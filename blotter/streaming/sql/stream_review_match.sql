SELECT DISTINCT record_no, review_id, incident.incident_id, loaded_at, reviewed_at, verdict
FROM ({{labelled}}) AS incident
LEFT JOIN severity_reviews AS review ON review.incident_id = incident.incident_id
    AND reviewed_at BETWEEN loaded_at - INTERVAL 1 DAY AND loaded_at + INTERVAL 30 DAY
WHERE severity = 'SEVERE'
