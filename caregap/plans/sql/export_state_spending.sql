SELECT state_name, total_population, elderly_population, va_spending, va_spending_per_elderly,
    counties_with_spending
FROM state_mart WHERE va_spending > 0 ORDER BY va_spending DESC, state_name
