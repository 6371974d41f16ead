-- The rows of the six standard analyses, with their keys as text and the size of the table.
SELECT *, (SELECT count(*) FROM crime_incidents) AS table_rows FROM (
    SELECT 'severity_by_district' AS analysis, district AS key_1, severity AS key_2, incidents
    FROM ({{severity_by_district}})
    UNION ALL SELECT 'monthly_trend', district, month::VARCHAR, incidents FROM ({{monthly_trend}})
    UNION ALL SELECT 'shift_profile', weekday::VARCHAR, shift, incidents FROM ({{shift_profile}})
    UNION ALL SELECT 'dispatch_delay', severity, NULL, incidents FROM ({{dispatch_delay}})
    UNION ALL SELECT 'high_rate_cities', city, NULL, incidents FROM ({{high_rate_cities}})
    UNION ALL SELECT 'geo_hotspots', district, rank::VARCHAR, incidents FROM ({{geo_hotspots}})
)
