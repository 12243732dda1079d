SELECT classification, count(DISTINCT zip_code) AS zip_codes,
    CAST(sum(medicare_provider_count) AS BIGINT) AS total_providers,
    CAST(sum(beneficiary_count) AS BIGINT) AS total_beneficiaries,
    round((avg(medicare_provider_count)) * 10) / 10 AS avg_providers,
    round((CAST(sum(beneficiary_count) AS DOUBLE) / nullif(sum(medicare_provider_count), 0)) * 10) / 10 AS beneficiaries_per_provider
FROM zip_mart GROUP BY classification
