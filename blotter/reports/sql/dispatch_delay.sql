SELECT severity, count(*) AS incidents, avg(delay_seconds) AS avg_seconds,
       median(delay_seconds) AS median_seconds,
       count(*) FILTER (delay_seconds <= target_seconds) AS within_target
FROM ({{delays}}) JOIN targets USING (severity)
GROUP BY severity
