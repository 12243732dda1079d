SELECT area_type, round((m) * 100) / 100 AS avg_charge_per_service, providers, beneficiaries,
    round((m - lag(m) OVER (ORDER BY area_type)) * 100) / 100 AS charge_difference
FROM (SELECT CASE WHEN ruca_classification IN ('Rural', 'Small Town') THEN 'Rural/Small Town' ELSE 'Urban/Metro' END AS area_type,
        avg(CAST(avg_charge_per_service AS DOUBLE)) AS m, count(DISTINCT npi) AS providers,
        CAST(sum(unique_beneficiaries) AS BIGINT) AS beneficiaries
      FROM provider_mart WHERE avg_charge_per_service > 0 GROUP BY 1)
