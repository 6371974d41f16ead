SELECT district, severity, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
FROM ({{labelled}})
GROUP BY district, severity
