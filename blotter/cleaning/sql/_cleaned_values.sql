-- Every row of the relation "raw" with its values cleaned.
SELECT * EXCLUDE (times, point, dispatch_date_time, start_date_time, end_date_time) REPLACE (
           coalesce({{titled_city}}, 'Unknown') AS city,
           coalesce(state, 'MD') AS state,
           if(point[1] = 0 AND point[2] = 0, NULL, point[1]) AS latitude,
           if(point[1] = 0 AND point[2] = 0, NULL, point[2]) AS longitude),
       times[1] AS dispatch_ts, times[2] AS start_ts, times[3] AS end_ts,
       coalesce(times[3] >= times[2], false) AS date_valid,
       {{severity}} AS severity
FROM (SELECT * REPLACE ({{stripped_city}} AS city),
             {{parsed_times}} AS times, {{parsed_position}} AS point
      FROM raw)
