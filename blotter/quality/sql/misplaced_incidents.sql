WITH centres AS (
    SELECT city, centre_lat AS latitude, centre_lon AS longitude
    FROM cities
    WHERE centre_lat IS NOT NULL AND centre_lon IS NOT NULL
), far AS (
    SELECT a.*, ({{metres_apart}}) / 1000 AS km_from_city
    FROM ({{located}}) AS a JOIN centres AS b USING (city)
    WHERE km_from_city > 25
)
SELECT record_no, a.city, 'far' AS problem, km_from_city,
       first(b.city ORDER BY {{metres_apart}}, b.city) AS nearest_city
FROM far AS a, centres AS b
GROUP BY ALL
UNION ALL
SELECT record_no, city, 'out_of_range', NULL, NULL
FROM crime_incidents
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT (abs(latitude) <= 90 AND abs(longitude) <= 180)
