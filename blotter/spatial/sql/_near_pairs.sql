-- Each incident with those that start at most a week later and lie at most 200 metres away.
WITH banded AS (SELECT *, floor(latitude * 500) AS band FROM ({{located}}))
SELECT a.record_no, b.record_no AS other_no, b.start_ts AS other_start,
       b.start_ts > a.start_ts AS is_later, a.severity = b.severity AS is_alike
FROM (SELECT *, unnest([band - 1, band, band + 1]) AS near_band FROM banded) AS a
JOIN banded AS b ON b.band = a.near_band
WHERE b.start_ts BETWEEN a.start_ts AND a.start_ts + INTERVAL 7 DAY AND {{metres_apart}} <= 200
