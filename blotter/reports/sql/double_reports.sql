WITH named AS (
    SELECT *, (city, block_address, replace(lower(crime_name1), ' ', '')) AS subject
    FROM crime_incidents
    WHERE start_ts IS NOT NULL AND block_address IS NOT NULL AND crime_name1 IS NOT NULL
), broken AS (
    SELECT *, start_ts > INTERVAL 15 MINUTE + lag(start_ts) OVER (
        PARTITION BY subject ORDER BY start_ts, record_no) AS breaks
    FROM named
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY subject ORDER BY start_ts) AS event_no
    FROM broken
)
SELECT record_no, incident_id,
       arg_min(record_no, (start_ts, record_no)) OVER whole_event AS first_record_no,
       count(*) OVER whole_event AS reports
FROM numbered
WINDOW whole_event AS (PARTITION BY subject, event_no)
QUALIFY count(DISTINCT incident_id) OVER whole_event >= 2
