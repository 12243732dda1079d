SELECT zip_code, state, classification, medicare_provider_count, beneficiary_count, priority_tier,
    CASE WHEN medicare_provider_count >= 1
         THEN round((CAST(beneficiary_count AS DOUBLE) / nullif(medicare_provider_count, 0)) * 10) / 10 END AS patients_per_provider
FROM zip_mart WHERE priority_tier IN ('High Priority', 'Medium Priority')
ORDER BY CASE WHEN priority_tier = 'High Priority' THEN 0 ELSE 1 END, beneficiary_count DESC, zip_code, state, classification, ruca_primary
LIMIT 100
