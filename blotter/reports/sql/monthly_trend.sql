WITH counts AS (
    SELECT district, month, count(*) AS incidents
    FROM ({{labelled}})
    WHERE is_listed AND month IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.incidents - coalesce(earlier.incidents, 0) AS change
FROM counts AS this
LEFT JOIN counts AS earlier
    ON earlier.district = this.district AND earlier.month + INTERVAL 1 MONTH = this.month
