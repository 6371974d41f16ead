SELECT year(start_ts)::INT AS start_year, severity, count(*) AS incidents,
       count(DISTINCT crime_name1) AS offence_names
FROM ({{labelled}})
GROUP BY ALL
