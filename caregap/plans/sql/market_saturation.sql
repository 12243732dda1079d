SELECT ruca_classification, providers, beneficiaries, round((r) * 10) / 10 AS beneficiaries_per_provider,
    CASE WHEN r > 100 THEN 'Undersupplied' WHEN r > 50 THEN 'Moderate' ELSE 'Well-supplied' END AS market_status
FROM (SELECT ruca_classification, count(DISTINCT npi) AS providers,
        CAST(sum(unique_beneficiaries) AS BIGINT) AS beneficiaries,
        CAST(sum(unique_beneficiaries) AS DOUBLE) / nullif(count(DISTINCT npi), 0) AS r
      FROM provider_mart GROUP BY ruca_classification)
