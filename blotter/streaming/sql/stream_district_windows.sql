WITH placed AS (
    SELECT district, severity,
           time_bucket(INTERVAL 6 HOUR, start_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ({{labelled}})
    WHERE start_ts IS NOT NULL
)
SELECT district, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS incidents, count(*) FILTER (severity = 'SEVERE') AS severe_incidents
FROM placed
GROUP BY ALL
