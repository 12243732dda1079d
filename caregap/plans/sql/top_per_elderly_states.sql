SELECT state_name, total_population, elderly_population, va_spending, va_spending_per_elderly
FROM state_mart ORDER BY va_spending_per_elderly DESC NULLS LAST, state_name LIMIT 15
