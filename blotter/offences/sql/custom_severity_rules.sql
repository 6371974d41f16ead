WITH relabelled AS (
    SELECT record_no, rule_set, incident.severity AS default_severity,
           first(rule.severity ORDER BY tier, rule_id) FILTER (
               keyword <> '' AND contains(lower(crime_name1), lower(keyword))) AS winner
    FROM ({{labelled}}) AS incident, severity_rules AS rule
    GROUP BY ALL
)
SELECT rule_set, default_severity, coalesce(winner, 'UNKNOWN') AS custom_severity,
       count(*) AS incidents
FROM relabelled
GROUP BY ALL
