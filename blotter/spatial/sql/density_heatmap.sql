WITH points AS (
    SELECT latitude, longitude, floor(latitude * 500)::BIGINT AS lat_cell,
           floor(longitude * 500)::BIGINT AS lon_cell
    FROM ({{located}})
), centres AS (
    SELECT lat_cell, lon_cell, count(*) AS incidents,
           (lat_cell + 0.5::DOUBLE) / 500 AS latitude, (lon_cell + 0.5::DOUBLE) / 500 AS longitude
    FROM points
    GROUP BY lat_cell, lon_cell
)
SELECT a.lat_cell, a.lon_cell, a.incidents,
       sum(greatest(1 - (({{metres_apart}}) / 500) ** 2, 0) ** 2) AS density
FROM (SELECT *, unnest(range(lat_cell - 3, lat_cell + 4)) AS band FROM centres) AS a
JOIN points AS b ON b.lat_cell = a.band
GROUP BY ALL
