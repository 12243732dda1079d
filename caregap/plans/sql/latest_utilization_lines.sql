SELECT npi, hcpcs_code, year, state, zip_code,
    b.provider_name AS provider_name, b.service_count AS service_count,
    b.beneficiary_count AS beneficiary_count, b.submitted_charge AS submitted_charge,
    b.allowed_amount AS allowed_amount, b.landed_at AT TIME ZONE 'UTC' AS landed_at
FROM (
    SELECT npi, hcpcs_code, year, state, zip_code,
        arg_max({'provider_name': provider_name, 'service_count': service_count,
                 'beneficiary_count': beneficiary_count, 'submitted_charge': submitted_charge,
                 'allowed_amount': allowed_amount, 'landed_at': landed_at},
                (landed_at, service_count, submitted_charge, allowed_amount, provider_name,
                 beneficiary_count IS NOT NULL, beneficiary_count)) AS b
    FROM stage_utilization GROUP BY ALL
)
