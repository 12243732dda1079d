SELECT state_fips, state_abbr, state_name,
    (SELECT count(*) FROM county_mart m WHERE m.state_fips = s.state_fips) AS counties,
    CAST(coalesce((SELECT sum(total_population) FROM state_mart m WHERE m.state_name = s.state_name), 0) AS BIGINT) AS total_population,
    coalesce((SELECT sum(va_spending) FROM state_mart m WHERE m.state_name = s.state_name), 0) AS va_spending,
    (SELECT count(*) FROM zip_mart m WHERE m.state = s.state_abbr AND priority_tier = 'High Priority') AS high_priority_zips,
    (SELECT count(DISTINCT npi) FROM provider_mart m WHERE m.state = s.state_abbr) AS providers,
    (SELECT count(*) FROM stage_facilities m WHERE m.state = s.state_abbr) AS facilities,
    (SELECT count(*) FROM provider_lines m WHERE upper(trim(Rndrng_Prvdr_State_Abrvtn)) = s.state_abbr) AS delivered_lines
FROM state_dim s
