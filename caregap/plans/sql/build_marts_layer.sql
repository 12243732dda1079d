SELECT 'provider_network_summary' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM county_mart
UNION ALL SELECT 'rural_access_gaps', count(*) FROM zip_mart
UNION ALL SELECT 'provider_service_patterns', count(*) FROM provider_mart
UNION ALL SELECT 'spending_by_region', count(*) FROM state_mart
