SELECT isodow(start_ts)::INT AS weekday, shift, count(*) AS incidents,
       count(*) FILTER (severity = 'SEVERE') AS severe_incidents
FROM ({{labelled}}) JOIN shifts ON from_hour <= hour(start_ts) AND hour(start_ts) < to_hour
GROUP BY ALL
