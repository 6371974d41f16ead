WITH counts AS (
    SELECT city, regexp_replace(trim(lower(crime_name1), ' '), ' +', ' ', 'g') AS offence,
           count(*) AS incidents
    FROM crime_incidents
    WHERE offence <> ''
    GROUP BY ALL
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY incidents DESC, offence)::INT AS rank,
       offence, incidents, incidents / sum(incidents) OVER (PARTITION BY city) AS share,
       share * sum(incidents) OVER () / sum(incidents) OVER (PARTITION BY offence) AS concentration
FROM counts
QUALIFY rank <= 5
