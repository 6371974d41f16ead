WITH gaps AS (
    SELECT *, (epoch_us(start_ts) - epoch_us(lag(start_ts) OVER (
        PARTITION BY city, block_address ORDER BY start_ts))) // 1000000 AS gap
    FROM crime_incidents
    WHERE start_ts IS NOT NULL AND block_address IS NOT NULL
)
SELECT city, block_address, count(*) AS incidents, min(start_ts) AS first_start,
       max(start_ts) AS last_start, count(*) FILTER (gap <= 30 * 86400) AS quick_repeats,
       median(gap) AS median_gap_seconds
FROM gaps
GROUP BY ALL
HAVING count(*) >= 2
