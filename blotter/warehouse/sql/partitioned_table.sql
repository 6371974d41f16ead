SELECT year(start_ts)::INT AS start_year, city, count(*) AS incidents,
       min(start_ts) AS first_start, max(start_ts) AS last_start
FROM (SELECT city, start_ts FROM crime_incidents
      UNION ALL
      SELECT city, start_ts FROM ({{unseen_incidents}}) WHERE year(start_ts) = 2021)
GROUP BY ALL
