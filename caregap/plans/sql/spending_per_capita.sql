SELECT state_name, total_population, elderly_population, va_spending, va_spending_per_elderly,
    round((CAST(va_spending AS DOUBLE) / nullif(total_population, 0)) * 100) / 100 AS va_spending_per_capita, counties_with_spending
FROM state_mart WHERE va_spending > 0
ORDER BY va_spending_per_elderly DESC NULLS LAST, state_name LIMIT 20
