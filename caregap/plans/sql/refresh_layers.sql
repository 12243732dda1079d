SELECT 'raw' AS layer, * FROM (SELECT 'va_facilities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM facility_features
UNION ALL SELECT 'medicare_providers', count(*) FROM provider_lines
UNION ALL SELECT 'ruca_codes', count(*) FROM ruca_zips
UNION ALL SELECT 'census_population', count(*) FROM county_population
UNION ALL SELECT 'va_expenditures', count(*) FROM county_spending)
UNION ALL SELECT 'staging', * FROM (SELECT 'facilities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stage_facilities
UNION ALL SELECT 'rural_urban_codes', count(*) FROM stage_ruca
UNION ALL SELECT 'population', count(*) FROM stage_population
UNION ALL SELECT 'medicare_utilization', count(*) FROM stage_utilization
UNION ALL SELECT 'va_spending', count(*) FROM stage_spending)
UNION ALL SELECT 'analytics', * FROM (SELECT 'provider_network_summary' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM county_mart
UNION ALL SELECT 'rural_access_gaps', count(*) FROM zip_mart
UNION ALL SELECT 'provider_service_patterns', count(*) FROM provider_mart
UNION ALL SELECT 'spending_by_region', count(*) FROM state_mart)
