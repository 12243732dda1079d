SELECT state_name, county_name, population_65plus, rural_zip_codes, total_providers,
    round((CAST(total_providers * 1000 AS DOUBLE) / nullif(population_65plus, 0)) * 100) / 100 AS providers_per_1000_elderly
FROM (
    SELECT p.state_name, p.county_name, p.population_65plus,
        count(DISTINCT z.zip_code) AS rural_zip_codes,
        CAST(sum(z.medicare_provider_count) AS BIGINT) AS total_providers
    FROM zip_mart z JOIN zip_geo g ON z.zip_code = g.zip_code JOIN stage_population p ON p.county_fips = g.county_fips
    WHERE z.classification = 'Rural'
    GROUP BY p.state_name, p.county_name, p.population_65plus
    HAVING sum(z.medicare_provider_count) < 10
)
ORDER BY population_65plus DESC NULLS LAST, state_name, county_name LIMIT 30
