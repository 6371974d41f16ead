SELECT district, floor(latitude * 100)::BIGINT AS lat_cell,
       floor(longitude * 100)::BIGINT AS lon_cell, count(*) AS incidents,
       row_number() OVER (
           PARTITION BY district ORDER BY count(*) DESC, lat_cell, lon_cell)::INT AS rank
FROM ({{located}})
WHERE is_listed
GROUP BY district, lat_cell, lon_cell
QUALIFY rank <= 3
