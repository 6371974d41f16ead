WITH counts AS (
    SELECT city, population, count(record_no) AS incidents
    FROM cities LEFT JOIN crime_incidents USING (city)
    WHERE population > 0
    GROUP BY ALL
)
SELECT city, incidents, 1000 * incidents / population AS rate_per_1000
FROM counts
QUALIFY incidents * sum(population) OVER () > population * sum(incidents) OVER ()
