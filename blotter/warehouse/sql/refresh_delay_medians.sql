SELECT city, month, count(*) AS incidents, median(delay_seconds) AS median_seconds,
       bool_or(loaded_at >= '2021-07-01') AS refreshed
FROM ({{delays}})
GROUP BY ALL
