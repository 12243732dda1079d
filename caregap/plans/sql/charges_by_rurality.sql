SELECT ruca_classification, providers, beneficiaries, services,
    round((m) * 100) / 100 AS avg_charge_per_service, round((CAST(services AS DOUBLE) * m) * 100) / 100 AS estimated_total_charges
FROM (SELECT ruca_classification, count(DISTINCT npi) AS providers,
        CAST(sum(unique_beneficiaries) AS BIGINT) AS beneficiaries,
        CAST(sum(total_services) AS BIGINT) AS services,
        avg(CAST(avg_charge_per_service AS DOUBLE)) AS m
      FROM provider_mart WHERE avg_charge_per_service > 0 GROUP BY ruca_classification)
