WITH verdicts AS (
    SELECT incident_id, verdict
    FROM severity_reviews
    WHERE verdict IS NOT NULL
    GROUP BY incident_id, verdict
    QUALIFY 1 = row_number() OVER (
        PARTITION BY incident_id
        ORDER BY count(DISTINCT review_id) DESC, max(reviewed_at) DESC, verdict)
)
SELECT verdict, severity, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY verdict) AS share_of_verdict
FROM ({{labelled}}) JOIN verdicts USING (incident_id)
GROUP BY verdict, severity
