SELECT 'provider_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM provider_lines
UNION ALL SELECT 'facility_features', count(*) FROM facility_features
UNION ALL SELECT 'ruca_zips', count(*) FROM ruca_zips
UNION ALL SELECT 'county_population', count(*) FROM county_population
UNION ALL SELECT 'county_spending', count(*) FROM county_spending
UNION ALL SELECT 'state_dim', count(*) FROM state_dim
UNION ALL SELECT 'zip_geo', count(*) FROM zip_geo
