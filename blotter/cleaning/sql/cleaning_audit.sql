WITH parsed AS (
    SELECT *, {{parsed_times}} AS times, {{parsed_position}} AS point,
           row_no > min(row_no) OVER (PARTITION BY incident_id) AS is_repeat
    FROM ({{export_text}})
), counts AS (
    SELECT count(*) AS input,
           count(*) FILTER (
               list_count(times) < list_count([dispatch_date_time, start_date_time, end_date_time])
           ) AS bad_timestamp,
           count(*) FILTER (list_count(point) < list_count([latitude, longitude]))
               AS bad_coordinate,
           count(*) FILTER (point[1] = 0 AND point[2] = 0) AS zero_coordinates,
           count(*) FILTER (city IS NULL) AS city_filled,
           count(*) FILTER (state IS NULL) AS state_filled,
           count(*) FILTER (is_repeat) AS duplicate,
           count(*) FILTER (NOT coalesce(times[3] >= times[2], false)) AS invalid_interval
    FROM parsed
)
UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE rows_affected
