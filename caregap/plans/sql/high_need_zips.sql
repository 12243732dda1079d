SELECT state, zip_code, classification, medicare_provider_count, beneficiary_count, priority_tier
FROM zip_mart WHERE priority_tier = 'High Priority'
ORDER BY beneficiary_count DESC, zip_code, state, classification, ruca_primary LIMIT 20
