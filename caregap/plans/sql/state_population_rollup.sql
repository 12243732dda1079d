SELECT state_name, count(*) AS total_counties,
    CAST(sum(population_total) AS BIGINT) AS total_population,
    CAST(sum(population_65plus) AS BIGINT) AS total_seniors,
    CAST(sum(va_facilities_count) AS BIGINT) AS va_facilities,
    round((avg(CAST(pct_elderly AS DOUBLE))) * 100) / 100 AS avg_pct_elderly
FROM county_mart GROUP BY state_name ORDER BY total_population DESC NULLS LAST, state_name LIMIT 10
