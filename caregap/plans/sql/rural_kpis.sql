SELECT 'Total Rural ZIP Codes' AS metric,
    CAST(count(DISTINCT zip_code) FILTER (WHERE classification = 'Rural') AS BIGINT) AS value FROM zip_mart
UNION ALL SELECT 'High Priority Areas', CAST(count(*) FILTER (WHERE priority_tier = 'High Priority') AS BIGINT) FROM zip_mart
UNION ALL SELECT 'Total Rural Beneficiaries', CAST(sum(beneficiary_count) FILTER (WHERE classification = 'Rural') AS BIGINT) FROM zip_mart
UNION ALL SELECT 'Rural Areas with Zero Providers',
    CAST(count(*) FILTER (WHERE classification = 'Rural' AND medicare_provider_count = 0) AS BIGINT) FROM zip_mart
