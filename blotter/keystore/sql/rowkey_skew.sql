WITH placed AS (
    SELECT unnest(['city', 'month', 'salt']) AS design,
           unnest([city, coalesce(strftime(start_ts, '%Y-%m'), 'none'),
                   md5(coalesce(incident_id, 'none'))[1]]) AS bucket
    FROM crime_incidents
)
SELECT design, bucket, count(*) AS row_count,
       count(*) / avg(count(*)) OVER (PARTITION BY design) AS ratio_to_mean
FROM placed
GROUP BY design, bucket
