SELECT state_name, population_total, population_65plus, va_facilities_count, pct_elderly,
    va_facilities_per_100k_elderly
FROM (SELECT *, round((CAST(va_facilities_count * 100000 AS DOUBLE) / nullif(population_65plus, 0)) * 100) / 100 AS va_facilities_per_100k_elderly
      FROM county_mart WHERE population_65plus > 50000)
ORDER BY va_facilities_per_100k_elderly DESC NULLS LAST, state_name, county_name, county_fips LIMIT 20
