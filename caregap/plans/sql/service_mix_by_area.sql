SELECT state, ruca_classification, count(DISTINCT npi) AS provider_count,
    avg(CAST(unique_procedures AS DOUBLE)) AS avg_procedures_per_provider,
    avg(CAST(unique_beneficiaries AS DOUBLE)) AS avg_patients_per_provider,
    avg(CAST(total_services AS DOUBLE)) AS avg_services_per_provider
FROM provider_mart GROUP BY state, ruca_classification
