WITH steps AS (
    SELECT district, unnest([start_ts, end_ts]) AS moment, unnest([1, -1]) AS step
    FROM ({{labelled}})
    WHERE end_ts > start_ts
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY district ORDER BY moment)::BIGINT AS level FROM steps
)
SELECT district, date_trunc('month', moment)::DATE AS month, max(level) AS peak_open,
       first(moment ORDER BY level DESC, moment) AS peak_ts
FROM levels
WHERE step = 1
GROUP BY ALL
