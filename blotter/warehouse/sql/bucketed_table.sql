SELECT record_no, incident_id, city, count(DISTINCT review_id) AS reviews,
       first(verdict ORDER BY reviewed_at DESC, review_id DESC) AS last_verdict
FROM crime_incidents JOIN severity_reviews USING (incident_id)
GROUP BY ALL
