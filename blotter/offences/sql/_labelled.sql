-- The stored incidents with their severity, district and month.
SELECT crime_incidents.*, {{severity}} AS severity, date_trunc('month', start_ts)::DATE AS month,
       coalesce(district, 'Unassigned') AS district, cities.district IS NOT NULL AS is_listed
FROM crime_incidents LEFT JOIN cities USING (city)
