WITH months AS (
    SELECT cities.city, y, m, count(start_ts) AS n
    FROM cities CROSS JOIN range(2018, 2022) AS years(y) CROSS JOIN range(1, 13) AS calendar(m)
    LEFT JOIN crime_incidents AS i
        ON i.city = cities.city AND year(start_ts) = y AND month(start_ts) = m
    GROUP BY ALL
), slopes AS (
    SELECT city, median((b.n - a.n) / (b.y - a.y)) AS median_slope,
           sum(sign(b.n - a.n))::INT AS score
    FROM months AS a JOIN months AS b USING (city, m) WHERE b.y > a.y
    GROUP BY city
), spread AS (
    SELECT city, sum(n * t)::BIGINT AS incidents,
           (12 * 4 * 3 * 13 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS variance
    FROM (SELECT city, m, n, count(*) AS t FROM months GROUP BY ALL)
    GROUP BY city
)
SELECT city, incidents, median_slope, score,
       if(score = 0, 0, (score - sign(score)) / sqrt(variance)) AS z,
       CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'unclear' END AS trend
FROM slopes JOIN spread USING (city)
