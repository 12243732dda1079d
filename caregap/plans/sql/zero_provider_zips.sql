SELECT state, zip_code, classification, beneficiary_count, priority_tier
FROM zip_mart WHERE medicare_provider_count = 0 AND beneficiary_count >= 1
ORDER BY beneficiary_count DESC, zip_code, state, classification, ruca_primary LIMIT 100
