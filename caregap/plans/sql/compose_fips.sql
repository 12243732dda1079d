SELECT STATE AS state_code, COUNTY AS county_code,
    CASE WHEN length(STATE) >= 2 THEN STATE ELSE lpad(STATE, 2, '0') END
    || CASE WHEN length(COUNTY) >= 3 THEN COUNTY ELSE lpad(COUNTY, 3, '0') END AS fips
FROM (SELECT DISTINCT STATE, COUNTY FROM county_population)
