WITH per_key AS (
    SELECT npi, hcpcs_code, year, state, zip_code, count(*) AS deliveries,
        arg_max({'landed_at': landed_at, 'services': service_count,
                 'cost': CAST(service_count AS DOUBLE) * allowed_amount},
                (landed_at, service_count, submitted_charge, allowed_amount)) AS cur,
        arg_min({'landed_at': landed_at, 'services': service_count,
                 'cost': CAST(service_count AS DOUBLE) * allowed_amount},
                (landed_at, -service_count, -submitted_charge, -allowed_amount)) AS first
    FROM stage_utilization GROUP BY ALL
)
SELECT year, CAST(sum(deliveries) AS BIGINT) AS lines_delivered, count(*) AS current_lines,
    count(*) FILTER (WHERE cur.landed_at > first.landed_at) AS revised_lines,
    CAST(sum(first.services) AS BIGINT) AS first_services,
    CAST(sum(cur.services) AS BIGINT) AS current_services,
    CAST(sum(cur.services) - sum(first.services) AS BIGINT) AS services_change,
    sum(first.cost) AS first_allowed_cost, sum(cur.cost) AS current_allowed_cost,
    sum(cur.cost) - sum(first.cost) AS allowed_cost_change
FROM per_key GROUP BY year
