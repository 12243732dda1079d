SELECT * FROM (
    SELECT state, count(DISTINCT npi) AS rural_providers,
        CAST(sum(unique_beneficiaries) AS BIGINT) AS total_rural_beneficiaries,
        avg(CAST(unique_procedures AS DOUBLE)) AS avg_procedure_diversity,
        round((avg(CAST(avg_charge_per_service AS DOUBLE))) * 100) / 100 AS avg_charge
    FROM provider_mart WHERE ruca_classification = 'Rural' GROUP BY state)
WHERE rural_providers > 100
