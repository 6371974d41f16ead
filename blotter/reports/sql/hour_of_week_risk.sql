WITH hours AS (
    SELECT severity, start_ts, end_ts,
           unnest(generate_series(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS clock
    FROM ({{labelled}})
    WHERE end_ts >= start_ts
)
SELECT severity, isodow(clock)::INT AS weekday, hour(clock)::INT AS hour_of_day,
       sum(if(end_ts = start_ts, 1,
           (epoch_us(least(end_ts, clock + INTERVAL 1 HOUR)) - epoch_us(greatest(start_ts, clock)))
           / (epoch_us(end_ts) - epoch_us(start_ts)))) AS expected_incidents
FROM hours
GROUP BY ALL
HAVING expected_incidents > 0
