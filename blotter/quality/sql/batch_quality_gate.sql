SELECT batch_no, count(*) AS input_rows,
       count(*) FILTER (incident_id IS NULL) AS no_id,
       count(*) FILTER (start_ts IS NULL) AS no_start,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_position,
       4 * greatest(no_id, no_start, no_position) <= input_rows AS passed
FROM ({{export_rows}})
GROUP BY batch_no
