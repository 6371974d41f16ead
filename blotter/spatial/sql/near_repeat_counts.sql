SELECT record_no, count(other_no) AS followers,
       first(other_no ORDER BY other_start, other_no) AS first_follower
FROM ({{located}}) LEFT JOIN (SELECT * FROM ({{near_pairs}}) WHERE is_later) USING (record_no)
WHERE start_ts IS NOT NULL
GROUP BY record_no
