WITH RECURSIVE busy AS MATERIALIZED (
    SELECT floor(latitude * 500)::BIGINT AS lat_cell, floor(longitude * 500)::BIGINT AS lon_cell,
           count(*) AS incidents,
           row_number() OVER (ORDER BY count(*) DESC, lat_cell, lon_cell) AS place_no
    FROM ({{located}})
    GROUP BY lat_cell, lon_cell
    QUALIFY count(*) > avg(count(*)) OVER ()
), links AS MATERIALIZED (
    SELECT a.place_no, b.place_no AS neighbour
    FROM (SELECT place_no, lat_cell + north AS lat_cell, lon_cell + east AS lon_cell
          FROM busy, range(-1, 2) AS n(north), range(-1, 2) AS e(east)) AS a
    JOIN busy AS b USING (lat_cell, lon_cell)
), reached(place_no, origin) AS (
    SELECT place_no, place_no FROM links GROUP BY place_no HAVING place_no = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (place_no)
), members AS (
    SELECT place_no, min(origin) AS origin FROM reached GROUP BY place_no
)
SELECT cell.lat_cell, cell.lon_cell, cell.incidents,
       head.lat_cell AS zone_lat_cell, head.lon_cell AS zone_lon_cell,
       count(*) OVER (PARTITION BY origin) AS zone_cells,
       sum(cell.incidents) OVER (PARTITION BY origin)::BIGINT AS zone_incidents
FROM members JOIN busy AS cell USING (place_no) JOIN busy AS head ON head.place_no = origin
