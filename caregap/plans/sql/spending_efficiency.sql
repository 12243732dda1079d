SELECT s.state_name, s.va_spending, s.elderly_population,
    CAST(coalesce(p.n, 0) AS BIGINT) AS medicare_providers, s.va_spending_per_elderly,
    round((CAST(s.va_spending AS DOUBLE) / nullif(coalesce(p.n, 0), 0)) * 100) / 100 AS va_spending_per_provider,
    CASE WHEN s.va_spending_per_elderly > 1000 THEN 'High Spending'
         WHEN s.va_spending_per_elderly > 500 THEN 'Moderate Spending' ELSE 'Low Spending' END AS spending_category
FROM state_mart s LEFT JOIN state_dim d ON d.state_name = s.state_name
LEFT JOIN (SELECT state, count(DISTINCT npi) AS n FROM stage_utilization GROUP BY state) p ON p.state = d.state_abbr
WHERE s.va_spending > 0
