SELECT state_name, county_name, population_total, population_65plus, va_facilities_count, pct_elderly
FROM county_mart WHERE population_65plus > 5000 ORDER BY state_name, county_name, county_fips
