SELECT 'facilities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stage_facilities
UNION ALL SELECT 'rural_urban_codes', count(*) FROM stage_ruca
UNION ALL SELECT 'population', count(*) FROM stage_population
UNION ALL SELECT 'medicare_utilization', count(*) FROM stage_utilization
UNION ALL SELECT 'va_spending', count(*) FROM stage_spending
