WITH dated AS (
    SELECT batch_no, if(start_ts <= received_at, start_ts, NULL) AS began FROM ({{export_rows}})
), deliveries AS (
    SELECT batch_no, max(began) AS latest FROM dated GROUP BY batch_no
), marks AS (
    SELECT this.batch_no, max(earlier.latest) - INTERVAL 30 DAY AS mark
    FROM deliveries AS this LEFT JOIN deliveries AS earlier ON earlier.batch_no < this.batch_no
    GROUP BY this.batch_no
), judged AS (
    SELECT began, coalesce(began < mark, false) AS is_late FROM dated JOIN marks USING (batch_no)
)
SELECT began::DATE AS day, count(began) FILTER (NOT is_late) AS on_time_rows,
       count(*) FILTER (is_late) AS late_rows, count(*) - count(began) AS undated_rows
FROM judged
GROUP BY ALL
