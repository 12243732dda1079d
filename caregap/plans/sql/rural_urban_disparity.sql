SELECT area_type, count(DISTINCT zip_code) AS zip_codes,
    CAST(sum(medicare_provider_count) AS BIGINT) AS providers,
    CAST(sum(beneficiary_count) AS BIGINT) AS beneficiaries,
    round((CAST(sum(beneficiary_count) AS DOUBLE) / nullif(sum(medicare_provider_count), 0)) * 10) / 10 AS beneficiaries_per_provider,
    round((CAST(sum(medicare_provider_count) * 1000 AS DOUBLE) / nullif(sum(beneficiary_count), 0)) * 100) / 100 AS providers_per_1000_beneficiaries
FROM (SELECT *, CASE WHEN classification IN ('Rural', 'Small Town') THEN 'Rural/Small Town'
                     WHEN classification = 'Micropolitan' THEN 'Micropolitan' ELSE 'Metropolitan' END AS area_type
      FROM zip_mart) GROUP BY area_type
