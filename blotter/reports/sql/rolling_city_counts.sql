WITH daily AS (
    SELECT city, start_ts::DATE AS day, count(*) AS incidents
    FROM crime_incidents
    WHERE start_ts IS NOT NULL
    GROUP BY ALL
), looking_back AS (
    SELECT today.*, coalesce(earlier.incidents, 0) AS n
    FROM (SELECT *, unnest(range(1, 29))::INT AS ago FROM daily) AS today
    LEFT JOIN daily AS earlier ON earlier.city = today.city AND earlier.day = today.day - ago
)
SELECT city, day, incidents, (incidents + sum(n) FILTER (ago <= 6))::BIGINT AS last_7_days,
       avg(n) AS base_mean, stddev_pop(n) AS base_stddev,
       incidents >= 3 AND 28 * incidents > sum(n)
           AND (28 * incidents - sum(n)) ** 2 > 9 * (28 * sum(n * n) - sum(n) ** 2) AS spike
FROM looking_back
GROUP BY city, day, incidents
