SELECT p.state_fips, p.county_fips, p.county_name, p.state_name,
    p.population_total, p.population_65plus,
    CAST(coalesce(fc.n, 0) AS BIGINT) AS va_facilities_count,
    CAST(round((CAST(p.population_65plus AS DOUBLE) / nullif(p.population_total, 0) * 100) * 100) / 100 AS DECIMAL(5, 2)) AS pct_elderly,
    DATE '2025-01-01' AS load_date
FROM stage_population p
LEFT JOIN (SELECT state, count(*) AS n FROM stage_facilities GROUP BY state) fc ON p.state_name = fc.state
