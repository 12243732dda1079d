SELECT ruca_classification, count(DISTINCT npi) AS providers,
    avg(CAST(unique_beneficiaries AS DOUBLE)) AS avg_patients_per_provider
FROM provider_mart GROUP BY ruca_classification
