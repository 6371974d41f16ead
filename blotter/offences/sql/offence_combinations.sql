WITH members AS (
    SELECT DISTINCT incident_id,
           regexp_replace(trim(lower(crime_name1), ' '), ' +', ' ', 'g') AS offence
    FROM ({{export_text}})
    WHERE incident_id IS NOT NULL AND offence <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY offence) AS total FROM members
)
SELECT a.offence AS offence_a, b.offence AS offence_b, count(*) AS incidents,
       a.total AS incidents_a, b.total AS incidents_b,
       count(*) * (SELECT count(DISTINCT incident_id) FROM members) / (a.total * b.total) AS lift
FROM counted AS a JOIN counted AS b ON a.incident_id = b.incident_id AND a.offence < b.offence
GROUP BY a.offence, b.offence, a.total, b.total
HAVING count(*) >= 2
