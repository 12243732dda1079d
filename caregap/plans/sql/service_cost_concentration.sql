SELECT hcpcs_code, total_cost,
    CAST(row_number() OVER (ORDER BY total_cost DESC, hcpcs_code) AS INTEGER) AS cost_rank,
    total_cost / nullif(sum(total_cost) OVER (), 0) AS cost_share,
    sum(total_cost) OVER (ORDER BY total_cost DESC, hcpcs_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / nullif(sum(total_cost) OVER (), 0) AS cumulative_share
FROM (SELECT hcpcs_code, coalesce(sum(CAST(service_count AS DOUBLE) * allowed_amount), 0.0) AS total_cost
      FROM stage_utilization GROUP BY hcpcs_code)
