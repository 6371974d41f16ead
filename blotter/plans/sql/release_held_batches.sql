WITH usual AS ({{export_rows}}),
passed_at_once AS (SELECT batch_no FROM ({{batch_quality_gate}}) WHERE passed),
released AS (
    -- The added formats are the usual ones with dots for slashes.
    WITH incident_export AS (
        SELECT * EXCLUDE (dispatch_date_time, start_date_time, end_date_time),
               regexp_replace(COLUMNS('_date_time$'), '^(\d+)\.(\d+)\.', '\1/\2/')
        FROM main.incident_export ANTI JOIN passed_at_once USING (batch_no)
    )
    FROM ({{export_rows}})
    SEMI JOIN (SELECT batch_no FROM ({{batch_quality_gate}}) WHERE passed) USING (batch_no)
)
SELECT incident_id, row_no, batch_no, released, dispatch_ts, start_ts, end_ts, crime_name1, city,
       state, latitude, longitude, place, block_address, remarks, date_valid
FROM (SELECT *, false AS released FROM usual SEMI JOIN passed_at_once USING (batch_no)
      UNION ALL BY NAME
      SELECT *, true AS released FROM released)
QUALIFY row_no = min(row_no) OVER (PARTITION BY incident_id)
