SELECT npi, provider_name, state, ruca_classification, total_services, unique_beneficiaries,
    unique_procedures, round((CAST(total_services AS DOUBLE) / nullif(unique_beneficiaries, 0)) * 10) / 10 AS services_per_patient,
    avg_charge_per_service AS avg_charge
FROM provider_mart WHERE total_services > 0
ORDER BY total_services DESC, npi, provider_name, state, zip_code, ruca_classification LIMIT 100
