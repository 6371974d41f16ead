SELECT month, count(*) AS incidents,
       count(*) FILTER (days <= 1) / count(*) AS by_day_1,
       count(*) FILTER (days <= 7) / count(*) AS by_day_7,
       count(*) FILTER (days <= 30) / count(*) AS by_day_30,
       count(*) FILTER (days <= 365) / count(*) AS by_day_365
FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(start_ts)) / 86400e6 AS days FROM ({{labelled}}))
WHERE days >= 0
GROUP BY month
