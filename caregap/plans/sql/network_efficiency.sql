SELECT ruca_classification, providers, beneficiaries, r AS beneficiaries_per_provider,
    CASE WHEN r < 50 THEN 'Oversupplied' WHEN r <= 100 THEN 'Well-balanced' WHEN r > 100 THEN 'Undersupplied' END AS efficiency
FROM (SELECT ruca_classification, count(DISTINCT npi) AS providers, CAST(sum(unique_beneficiaries) AS BIGINT) AS beneficiaries,
        CAST(sum(unique_beneficiaries) AS DOUBLE) / nullif(count(DISTINCT npi), 0) AS r
      FROM provider_mart GROUP BY ruca_classification)
