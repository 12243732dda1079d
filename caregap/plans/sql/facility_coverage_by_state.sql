SELECT state_name, total_va_facilities, elderly_population,
    round((CAST(total_va_facilities * 100000 AS DOUBLE) / nullif(elderly_population, 0)) * 100) / 100 AS va_per_100k_elderly
FROM (SELECT state_name, CAST(sum(va_facilities_count) AS BIGINT) AS total_va_facilities,
        CAST(sum(population_65plus) AS BIGINT) AS elderly_population
      FROM county_mart GROUP BY state_name)
WHERE total_va_facilities > 0
