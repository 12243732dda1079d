SELECT state_name, county_name, population_65plus, provider_count,
    round((rate) * 100) / 100 AS providers_per_1000_elderly,
    CASE WHEN rate < 5 THEN 'Critical Gap' ELSE 'Moderate Gap' END AS coverage_status
FROM (
    SELECT c.state_name, c.county_name, c.population_65plus, count(DISTINCT pr.npi) AS provider_count,
        CAST(count(DISTINCT pr.npi) * 1000 AS DOUBLE) / nullif(c.population_65plus, 0) AS rate
    FROM (SELECT * FROM county_mart WHERE population_65plus > 10000) c
    LEFT JOIN (SELECT DISTINCT g.county_fips AS link, u.npi FROM stage_utilization u JOIN zip_geo g ON u.zip_code = g.zip_code) pr ON pr.link = c.county_fips
    GROUP BY c.state_name, c.county_name, c.population_65plus
) WHERE rate < 10
