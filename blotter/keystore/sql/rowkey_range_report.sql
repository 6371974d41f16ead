SELECT range_id, start_ts::DATE AS day, city, count(*) AS incidents
FROM (SELECT DISTINCT * FROM range_requests) JOIN crime_incidents USING (city)
WHERE start_ts >= coalesce(from_ts, '-infinity') AND start_ts < coalesce(to_ts, 'infinity')
GROUP BY ALL
