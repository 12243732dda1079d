WITH lines AS (
    SELECT nullif(regexp_replace(Rndrng_NPI, '[^0-9]', '', 'g'), '') AS npi,
        lpad(substr(nullif(regexp_replace(Rndrng_Prvdr_Zip5, '[^0-9]', '', 'g'), ''), 1, 5), 5, '0') AS zip,
        upper(regexp_replace(Rndrng_Prvdr_State_Abrvtn, '^\s+|\s+$', '', 'g')) AS st
    FROM provider_lines
),
rz AS (SELECT lpad(substr(nullif(regexp_replace(ZIP_CODE, '[^0-9]', '', 'g'), ''), 1, 5), 5, '0') AS zip, RUCA1 FROM ruca_zips)
SELECT 'provider_lines' AS table_name, 'null_npi' AS rule, CAST(count(*) FILTER (WHERE npi IS NULL) AS BIGINT) AS violations FROM lines
UNION ALL SELECT 'provider_lines', 'repeated_rows',
    CAST((SELECT count(*) FROM provider_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM provider_lines)) AS BIGINT)
UNION ALL SELECT 'provider_lines', 'unmatched_zip',
    CAST(count(*) FILTER (WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip_code FROM zip_geo)) AS BIGINT) FROM lines
UNION ALL SELECT 'provider_lines', 'unknown_state',
    CAST(count(*) FILTER (WHERE st IS NULL OR st NOT IN (SELECT state_abbr FROM state_dim)) AS BIGINT) FROM lines
UNION ALL SELECT 'ruca_zips', 'null_zip', CAST(count(*) FILTER (WHERE zip IS NULL) AS BIGINT) FROM rz
UNION ALL SELECT 'ruca_zips', 'duplicate_zip', CAST(count(zip) - count(DISTINCT zip) AS BIGINT) FROM rz
UNION ALL SELECT 'ruca_zips', 'code_out_of_range',
    CAST(count(*) FILTER (WHERE RUCA1 IS NULL OR RUCA1 < 1 OR RUCA1 > 10.6) AS BIGINT) FROM rz
UNION ALL SELECT 'county_population', 'null_county', CAST(count(*) FILTER (WHERE COUNTY IS NULL) AS BIGINT) FROM county_population
UNION ALL SELECT 'facility_features', 'null_id',
    CAST(count(*) FILTER (WHERE attributes.StationID IS NULL) AS BIGINT) FROM facility_features
UNION ALL SELECT 'facility_features', 'null_geometry',
    CAST(count(*) FILTER (WHERE geometry IS NULL OR geometry.x IS NULL OR geometry.y IS NULL) AS BIGINT) FROM facility_features
UNION ALL SELECT 'county_spending', 'unknown_state',
    CAST(count(*) FILTER (WHERE lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) NOT IN (SELECT lower(state_name) FROM state_dim)) AS BIGINT)
    FROM county_spending
UNION ALL SELECT 'county_spending', 'null_amount',
    CAST(count(*) FILTER (WHERE expenditure_amount IS NULL) AS BIGINT) FROM county_spending
