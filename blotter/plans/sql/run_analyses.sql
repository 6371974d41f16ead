SELECT 'severity_by_district' AS analysis, count(*) AS result_rows FROM ({{severity_by_district}})
UNION ALL SELECT 'monthly_trend', count(*) FROM ({{monthly_trend}})
UNION ALL SELECT 'shift_profile', count(*) FROM ({{shift_profile}})
UNION ALL SELECT 'dispatch_delay', count(*) FROM ({{dispatch_delay}})
UNION ALL SELECT 'high_rate_cities', count(*) FROM ({{high_rate_cities}})
UNION ALL SELECT 'geo_hotspots', count(*) FROM ({{geo_hotspots}})
