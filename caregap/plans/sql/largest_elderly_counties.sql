SELECT state_name, county_name, population_total, population_65plus,
    round((CAST(pct_elderly AS DOUBLE)) * 10) / 10 AS pct_elderly, va_facilities_count
FROM county_mart ORDER BY population_65plus DESC NULLS LAST, state_name, county_name, county_fips LIMIT 50
