SELECT state, providers, zip_codes, beneficiaries,
    round((CAST(providers AS DOUBLE) / nullif(zip_codes, 0)) * 10) / 10 AS providers_per_zip,
    round((CAST(beneficiaries AS DOUBLE) / nullif(providers, 0)) * 10) / 10 AS beneficiaries_per_provider
FROM (SELECT state, count(DISTINCT npi) AS providers, count(DISTINCT zip_code) AS zip_codes,
        CAST(sum(unique_beneficiaries) AS BIGINT) AS beneficiaries
      FROM provider_mart GROUP BY state)
ORDER BY providers DESC, state LIMIT 20
