WITH current_lines AS (
    SELECT npi, year,
        arg_max({'services': service_count, 'beneficiaries': beneficiary_count},
                (landed_at, service_count, submitted_charge, allowed_amount, provider_name,
                 beneficiary_count IS NOT NULL, beneficiary_count)) AS b
    FROM stage_utilization GROUP BY npi, hcpcs_code, year, state, zip_code
),
per_year AS (
    SELECT npi, year, count(*) AS lines,
        CAST(sum(b.services) AS BIGINT) AS services,
        CAST(sum(b.beneficiaries) AS BIGINT) AS beneficiaries
    FROM current_lines GROUP BY npi, year
)
SELECT t.npi, t.year, t.lines, t.services, t.beneficiaries,
    CAST(t.services - p.services AS BIGINT) AS services_change,
    CAST(t.beneficiaries - p.beneficiaries AS BIGINT) AS beneficiaries_change
FROM per_year t LEFT JOIN per_year p ON p.npi = t.npi AND p.year = t.year - 1
