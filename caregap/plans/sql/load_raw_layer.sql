SELECT 'va_facilities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM facility_features
UNION ALL SELECT 'medicare_providers', count(*) FROM provider_lines
UNION ALL SELECT 'ruca_codes', count(*) FROM ruca_zips
UNION ALL SELECT 'census_population', count(*) FROM county_population
UNION ALL SELECT 'va_expenditures', count(*) FROM county_spending
