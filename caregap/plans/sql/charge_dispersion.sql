SELECT state, round((m) * 100) / 100 AS avg_charge, round((s) * 100) / 100 AS charge_variance, provider_count,
    round((CAST(s AS DOUBLE) / nullif(m, 0) * 100) * 10) / 10 AS coefficient_of_variation
FROM (SELECT state, avg(CAST(avg_charge_per_service AS DOUBLE)) AS m,
        stddev_samp(CAST(avg_charge_per_service AS DOUBLE)) AS s, count(DISTINCT npi) AS provider_count
      FROM provider_mart WHERE avg_charge_per_service > 0 GROUP BY state)
WHERE provider_count > 100
