WITH published AS (
    SELECT city, severity, unnest(if(loaded_at < '2021-01-01', [1, 2], [2])) AS run_no
    FROM ({{labelled}})
)
SELECT run_no + (SELECT coalesce(max(version_id), 0) FROM analysis_version) AS version_id,
       city, severity, count(*) AS incidents,
       sum(count(*)) OVER (PARTITION BY run_no)::BIGINT AS input_rows
FROM published
GROUP BY run_no, city, severity
