SELECT npi, provider_name, count(DISTINCT state) AS states_served,
    CAST(sum(unique_beneficiaries) AS BIGINT) AS total_beneficiaries,
    CAST(sum(total_services) AS BIGINT) AS total_services
FROM provider_mart GROUP BY npi, provider_name HAVING count(DISTINCT state) > 1
ORDER BY states_served DESC, total_services DESC NULLS LAST, npi, provider_name LIMIT 50
