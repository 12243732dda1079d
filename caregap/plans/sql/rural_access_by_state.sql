SELECT state, count(*) AS rural_zip_codes,
    count(*) FILTER (WHERE priority_tier = 'High Priority') AS high_priority_areas,
    CAST(sum(beneficiary_count) AS BIGINT) AS total_rural_beneficiaries,
    avg(medicare_provider_count) AS avg_providers_per_zip,
    round((CAST(sum(beneficiary_count) AS DOUBLE) / nullif(sum(medicare_provider_count), 0)) * 10) / 10 AS beneficiaries_per_provider
FROM zip_mart WHERE classification IN ('Rural', 'Small Town') GROUP BY state
