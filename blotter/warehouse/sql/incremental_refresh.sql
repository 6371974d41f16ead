SELECT city, severity, count(*) AS incidents, count(*) FILTER (is_added) AS added
FROM (SELECT city, severity, false AS is_added FROM ({{labelled}})
      UNION ALL
      SELECT city, severity, true FROM ({{unseen_incidents}}))
GROUP BY ALL
