WITH readings AS (
    SELECT record_no, city,
           unnest(['none', 'swapped', 'latitude_sign', 'longitude_sign']) AS slip,
           unnest([latitude, longitude, -latitude, latitude]) AS latitude,
           unnest([longitude, latitude, longitude, -longitude]) AS longitude
    FROM crime_incidents
), plausible AS (
    SELECT a.*, ({{metres_apart}}) / 1000 AS km_from_city
    FROM readings AS a
    JOIN (SELECT city, centre_lat AS latitude, centre_lon AS longitude FROM cities) AS b
        USING (city)
    WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND km_from_city <= 25
)
SELECT * FROM plausible
QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY slip <> 'none', km_from_city, slip) = 1
    AND slip <> 'none'
