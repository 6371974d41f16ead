SELECT grouping(district, start_year, severity, place)::INT AS totalled,
       district, start_year, severity, place, count(*) AS incidents,
       count(DISTINCT (city, block_address)) FILTER (block_address IS NOT NULL) AS addresses
FROM (SELECT *, year(start_ts)::INT AS start_year FROM ({{labelled}}))
GROUP BY CUBE (district, start_year, severity, place)
HAVING count(*) > 0
