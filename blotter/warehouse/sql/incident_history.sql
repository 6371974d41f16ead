WITH compared AS (
    SELECT *, (start_ts, end_ts, crime_name1, city) IS DISTINCT FROM
              lag((start_ts, end_ts, crime_name1, city)) OVER in_order AS differs
    FROM ({{export_rows}})
    WHERE incident_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY incident_id ORDER BY row_no)
), numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY incident_id ORDER BY row_no) AS revision
    FROM compared
)
SELECT incident_id, revision, min(row_no) AS row_no, arg_min(received_at, row_no) AS valid_from,
       lead(valid_from) OVER (PARTITION BY incident_id ORDER BY revision) AS valid_to,
       start_ts, end_ts, crime_name1, city, count(*) AS deliveries
FROM numbered
GROUP BY incident_id, revision, start_ts, end_ts, crime_name1, city
