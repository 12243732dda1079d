SELECT npi, provider_name, state, ruca_classification, total_services, unique_beneficiaries,
    avg_charge_per_service AS avg_charge,
    CAST(CAST(total_services AS DECIMAL(20, 0)) * avg_charge_per_service AS DOUBLE) AS estimated_total_revenue
FROM provider_mart WHERE total_services > 1000 AND avg_charge_per_service > 0
ORDER BY avg_charge_per_service DESC, npi, provider_name, state, zip_code, ruca_classification LIMIT 50
