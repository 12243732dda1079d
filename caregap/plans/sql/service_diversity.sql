SELECT npi, provider_name, state, zip_code, ruca_classification,
    CASE WHEN total_services > 0 THEN unique_procedures / log10(CAST(total_services AS DOUBLE) + 1) END AS service_diversity
FROM provider_mart
