SELECT city, block_address, count(*) AS approx_incidents
FROM crime_incidents
WHERE block_address IS NOT NULL
GROUP BY city, block_address
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
