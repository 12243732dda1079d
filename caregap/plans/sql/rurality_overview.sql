SELECT ruca_classification, count(DISTINCT npi) AS provider_count,
    CAST(sum(unique_beneficiaries) AS BIGINT) AS total_beneficiaries,
    avg(CAST(avg_charge_per_service AS DOUBLE)) AS avg_charge
FROM provider_mart GROUP BY ruca_classification
