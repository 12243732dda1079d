SELECT state, zip_code, classification AS rural_classification, medicare_provider_count,
    beneficiary_count, priority_tier,
    round((CAST(beneficiary_count AS DOUBLE) / nullif(medicare_provider_count, 0)) * 10) / 10 AS patients_per_provider
FROM zip_mart WHERE priority_tier = 'High Priority'
ORDER BY beneficiary_count DESC, zip_code, state, classification, ruca_primary LIMIT 50
