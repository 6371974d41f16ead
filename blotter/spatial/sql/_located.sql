-- The labelled incidents whose coordinates are possible.
SELECT * FROM ({{labelled}}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
