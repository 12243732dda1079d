-- Staging tables and marts as common table expressions over the raw feeds
-- (provider_lines, facility_features, ruca_zips, county_population,
-- county_spending, state_dim, zip_geo), with load_date fixed to 2025-01-01.
WITH
stage_facilities AS (
    SELECT
        attributes.StationID AS facility_id,
        attributes.StationName AS facility_name,
        attributes.StationType AS facility_type,
        attributes.address1 AS address,
        attributes.City AS city,
        upper(regexp_replace(attributes.State, '^\s+|\s+$', '', 'g')) AS state,
        lpad(substr(nullif(regexp_replace(attributes.Zip, '[^0-9]', '', 'g'), ''), 1, 5), 5, '0') AS zip_code,
        CAST(geometry.y AS DOUBLE) AS latitude,
        CAST(geometry.x AS DOUBLE) AS longitude,
        attributes.Phone AS phone,
        DATE '2025-01-01' AS load_date
    FROM facility_features
    WHERE attributes.StationID IS NOT NULL
),
stage_ruca AS (
    SELECT
        lpad(substr(nullif(regexp_replace(ZIP_CODE, '[^0-9]', '', 'g'), ''), 1, 5), 5, '0') AS zip_code,
        upper(regexp_replace(STATE, '^\s+|\s+$', '', 'g')) AS state,
        CAST(RUCA1 AS DOUBLE) AS ruca_primary,
        CAST(RUCA2 AS DOUBLE) AS ruca_secondary,
        CASE
            WHEN RUCA1 BETWEEN 1 AND 3 THEN 'Metropolitan'
            WHEN RUCA1 BETWEEN 4 AND 6 THEN 'Micropolitan'
            WHEN RUCA1 BETWEEN 7 AND 7.4 THEN 'Small Town'
            WHEN RUCA1 >= 8 THEN 'Rural'
            ELSE 'Unknown'
        END AS classification,
        DATE '2025-01-01' AS load_date
    FROM ruca_zips
    WHERE ZIP_CODE IS NOT NULL
),
population_padded AS (
    SELECT *,
        CASE WHEN length(STATE) >= 2 THEN STATE ELSE lpad(STATE, 2, '0') END AS st2,
        CASE WHEN length(COUNTY) >= 3 THEN COUNTY ELSE lpad(COUNTY, 3, '0') END AS co3
    FROM county_population
),
stage_population AS (
    SELECT
        st2 AS state_fips,
        st2 || co3 AS county_fips,
        STNAME AS state_name,
        CTYNAME AS county_name,
        CAST(POPESTIMATE2023 AS INTEGER) AS population_total,
        CAST(round(CAST(POPESTIMATE2023 AS DECIMAL(18, 0)) * 0.17) AS INTEGER) AS population_65plus,
        2023 AS year,
        DATE '2025-01-01' AS load_date
    FROM population_padded
    WHERE COUNTY IS NOT NULL
      AND NOT regexp_matches(regexp_replace(COUNTY, '[^0-9]', '', 'g'), '^0+$')
),
stage_population_literal AS (
    SELECT
        STATE AS state_fips,
        COUNTY AS county_fips,
        STNAME AS state_name,
        CTYNAME AS county_name,
        CAST(POPESTIMATE2023 AS INTEGER) AS population_total,
        CAST(round(CAST(POPESTIMATE2023 AS DECIMAL(18, 0)) * 0.17) AS INTEGER) AS population_65plus,
        2023 AS year,
        DATE '2025-01-01' AS load_date
    FROM county_population
    WHERE COUNTY IS NOT NULL AND COUNTY <> '000'
),
npi_digits AS (
    SELECT *, nullif(regexp_replace(Rndrng_NPI, '[^0-9]', '', 'g'), '') AS npi_d
    FROM provider_lines
),
stage_utilization AS (
    SELECT
        CASE WHEN length(npi_d) >= 10 THEN npi_d ELSE lpad(npi_d, 10, '0') END AS npi,
        regexp_replace(coalesce(Rndrng_Prvdr_First_Name, '') || ' ' || coalesce(Rndrng_Prvdr_Last_Org_Name, ''),
                       '^\s+|\s+$', '', 'g') AS provider_name,
        Rndrng_Prvdr_Crdntls AS credentials,
        Rndrng_Prvdr_Gndr AS gender,
        Rndrng_Prvdr_St1 AS address,
        Rndrng_Prvdr_City AS city,
        upper(regexp_replace(Rndrng_Prvdr_State_Abrvtn, '^\s+|\s+$', '', 'g')) AS state,
        lpad(substr(nullif(regexp_replace(Rndrng_Prvdr_Zip5, '[^0-9]', '', 'g'), ''), 1, 5), 5, '0') AS zip_code,
        HCPCS_Cd AS hcpcs_code,
        HCPCS_Desc AS hcpcs_description,
        CAST(round_even(Tot_Srvcs, 0) AS INTEGER) AS service_count,
        CAST(Tot_Benes AS INTEGER) AS beneficiary_count,
        CAST(Avg_Sbmtd_Chrg AS DOUBLE) AS submitted_charge,
        CAST(Avg_Mdcr_Alowd_Amt AS DOUBLE) AS allowed_amount,
        CAST(nullif(regexp_extract(source_file, '(\d{4})', 1), '') AS INTEGER) AS year,
        DATE '2025-01-01' AS load_date,
        landed_at
    FROM npi_digits
    WHERE npi_d IS NOT NULL
),
stage_utilization_literal AS (
    SELECT
        Rndrng_NPI AS npi,
        coalesce(Rndrng_Prvdr_First_Name, '') || ' ' || coalesce(Rndrng_Prvdr_Last_Org_Name, '') AS provider_name,
        Rndrng_Prvdr_Crdntls AS credentials,
        Rndrng_Prvdr_Gndr AS gender,
        Rndrng_Prvdr_St1 AS address,
        Rndrng_Prvdr_City AS city,
        Rndrng_Prvdr_State_Abrvtn AS state,
        Rndrng_Prvdr_Zip5 AS zip_code,
        HCPCS_Cd AS hcpcs_code,
        HCPCS_Desc AS hcpcs_description,
        CAST(round_even(Tot_Srvcs, 0) AS INTEGER) AS service_count,
        CAST(Tot_Benes AS INTEGER) AS beneficiary_count,
        CAST(Avg_Sbmtd_Chrg AS DOUBLE) AS submitted_charge,
        CAST(Avg_Mdcr_Alowd_Amt AS DOUBLE) AS allowed_amount,
        2022 AS year,
        DATE '2025-01-01' AS load_date
    FROM provider_lines
    WHERE Rndrng_NPI IS NOT NULL
),
stage_spending AS (
    SELECT
        coalesce(d.state_name, regexp_replace(s.state, '^\s+|\s+$', '', 'g')) AS state,
        CAST(NULL AS VARCHAR) AS county_fips,
        s.county AS county_name,
        CAST(s.fiscal_year AS INTEGER) AS fiscal_year,
        'Community Care' AS program_type,
        CAST(s.expenditure_amount AS DOUBLE) AS expenditure_amount,
        DATE '2025-01-01' AS load_date
    FROM county_spending s
    LEFT JOIN state_dim d
      ON lower(regexp_replace(s.state, '^\s+|\s+$', '', 'g')) = lower(d.state_name)
),
facility_counts AS (
    SELECT g.county_fips, count(*) AS n
    FROM stage_facilities f JOIN zip_geo g ON f.zip_code = g.zip_code
    GROUP BY g.county_fips
),
county_mart AS (
    SELECT
        p.state_fips, p.county_fips, p.county_name, p.state_name,
        p.population_total, p.population_65plus,
        CAST(coalesce(fc.n, 0) AS BIGINT) AS va_facilities_count,
        CAST(round(CAST(p.population_65plus AS DOUBLE) * 100 / nullif(p.population_total, 0) * 100) / 100 AS DECIMAL(5, 2)) AS pct_elderly,
        DATE '2025-01-01' AS load_date
    FROM stage_population p LEFT JOIN facility_counts fc ON p.county_fips = fc.county_fips
),
utilization_by_zip AS (
    SELECT zip_code, state,
        count(DISTINCT npi) AS providers,
        sum(beneficiary_count) AS beneficiaries,
        avg(submitted_charge) AS charge
    FROM stage_utilization
    GROUP BY zip_code, state
),
zip_mart AS (
    SELECT
        r.zip_code, r.state, r.classification, r.ruca_primary,
        CAST(coalesce(u.providers, 0) AS BIGINT) AS medicare_provider_count,
        CAST(coalesce(u.beneficiaries, 0) AS BIGINT) AS beneficiary_count,
        coalesce(u.charge, 0.0) AS avg_charge_per_service,
        CASE
            WHEN r.classification = 'Rural' AND coalesce(u.providers, 0) < 5 THEN 'High Priority'
            WHEN (r.classification = 'Rural' AND coalesce(u.providers, 0) < 10)
              OR (r.classification IN ('Small Town', 'Micropolitan') AND coalesce(u.providers, 0) < 20)
                THEN 'Medium Priority'
            ELSE 'Low Priority'
        END AS priority_tier,
        DATE '2025-01-01' AS load_date
    FROM stage_ruca r LEFT JOIN utilization_by_zip u ON r.zip_code = u.zip_code
    WHERE r.classification IN ('Rural', 'Small Town', 'Micropolitan')
),
provider_groups AS (
    SELECT npi, provider_name, state, zip_code,
        CAST(sum(service_count) AS BIGINT) AS total_services,
        CAST(sum(beneficiary_count) AS BIGINT) AS unique_beneficiaries,
        CAST(count(DISTINCT hcpcs_code) AS BIGINT) AS unique_procedures,
        avg(submitted_charge) AS mean_charge
    FROM stage_utilization
    GROUP BY npi, provider_name, state, zip_code
),
provider_mart AS (
    SELECT
        g.npi, g.provider_name, g.state, g.zip_code,
        coalesce(r.classification, 'Unknown') AS ruca_classification,
        g.total_services, g.unique_beneficiaries, g.unique_procedures,
        CAST(round(g.mean_charge * 100) / 100 AS DECIMAL(10, 2)) AS avg_charge_per_service,
        DATE '2025-01-01' AS load_date
    FROM provider_groups g
    LEFT JOIN (SELECT zip_code, classification FROM stage_ruca WHERE zip_code IS NOT NULL) r
      ON g.zip_code = r.zip_code
),
spending_per_state AS (
    SELECT state, sum(expenditure_amount) AS spending, count(*) AS records
    FROM stage_spending GROUP BY state
),
state_mart AS (
    SELECT
        p.state_name, p.state_fips,
        CAST(p.total_population AS BIGINT) AS total_population,
        CAST(p.elderly_population AS BIGINT) AS elderly_population,
        coalesce(s.spending, 0.0) AS va_spending,
        CAST(coalesce(s.records, 0) AS BIGINT) AS counties_with_spending,
        CAST(round(coalesce(s.spending, 0.0) / nullif(p.elderly_population, 0) * 100) / 100 AS DECIMAL(10, 2))
            AS va_spending_per_elderly,
        DATE '2025-01-01' AS load_date
    FROM (
        SELECT state_name, state_fips,
            sum(population_total) AS total_population,
            sum(population_65plus) AS elderly_population
        FROM stage_population GROUP BY state_name, state_fips
    ) p
    LEFT JOIN spending_per_state s ON p.state_name = s.state
)
