WITH counts AS (
    SELECT version_id, predecessor, district, severity, count(*) AS incidents
    FROM (SELECT *, lag(version_id) OVER (ORDER BY version_id) AS predecessor FROM analysis_version)
    JOIN ({{labelled}}) ON loaded_at <= created_at
    GROUP BY ALL
)
SELECT this.* EXCLUDE (predecessor), this.incidents - coalesce(earlier.incidents, 0) AS change
FROM counts AS this
LEFT JOIN counts AS earlier ON earlier.version_id = this.predecessor
    AND earlier.district = this.district AND earlier.severity = this.severity
