SELECT t.state, t.fiscal_year, t.total_spending,
    t.total_spending - p.total_spending AS change,
    (t.total_spending - p.total_spending) * 100 / nullif(p.total_spending, 0) AS pct_change
FROM (SELECT state, fiscal_year, sum(expenditure_amount) AS total_spending FROM stage_spending GROUP BY ALL) t
LEFT JOIN (SELECT state, fiscal_year, sum(expenditure_amount) AS total_spending FROM stage_spending GROUP BY ALL) p
  ON p.state IS NOT DISTINCT FROM t.state AND p.fiscal_year = t.fiscal_year - 1
