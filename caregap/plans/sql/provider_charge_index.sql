WITH current_lines AS (
    SELECT npi, hcpcs_code, year,
        arg_max({'services': service_count, 'charge': submitted_charge},
                (landed_at, service_count, submitted_charge, allowed_amount)) AS b
    FROM stage_utilization GROUP BY npi, hcpcs_code, year, state, zip_code
),
usual AS (
    SELECT hcpcs_code, year,
        coalesce(sum(b.services * b.charge) / nullif(sum(b.services), 0), 0) AS charge
    FROM current_lines GROUP BY hcpcs_code, year
),
totals AS (
    SELECT l.npi, CAST(coalesce(sum(l.b.services), 0) AS BIGINT) AS services,
        count(DISTINCT l.hcpcs_code) AS procedures,
        coalesce(sum(l.b.services * l.b.charge), 0) AS total_charges,
        coalesce(sum(l.b.services * u.charge), 0) AS expected_charges
    FROM current_lines l JOIN usual u
        ON u.hcpcs_code IS NOT DISTINCT FROM l.hcpcs_code AND u.year IS NOT DISTINCT FROM l.year
    GROUP BY l.npi
)
SELECT *, total_charges / nullif(expected_charges, 0) AS charge_index FROM totals
