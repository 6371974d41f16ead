WITH broken AS (
    SELECT *, start_ts >= INTERVAL 72 HOUR + lag(start_ts) OVER (
        PARTITION BY city, block_address ORDER BY start_ts) AS breaks
    FROM crime_incidents
    WHERE start_ts IS NOT NULL AND block_address IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (
        PARTITION BY city, block_address ORDER BY start_ts) AS episode
    FROM broken
)
SELECT city, block_address, min(start_ts) AS first_start, max(start_ts) AS last_start,
       count(*) AS incidents
FROM numbered
GROUP BY city, block_address, episode
HAVING count(*) >= 3
