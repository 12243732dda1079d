SELECT state, 'Rural' AS classification, count(*) AS rural_areas,
    avg(medicare_provider_count) AS avg_providers,
    'Single snapshot; see access_trend for change over data years' AS note
FROM zip_mart WHERE classification = 'Rural' GROUP BY state
