SELECT state_name, va_spending, elderly_population, va_spending_per_elderly,
    CAST(rank() OVER (ORDER BY va_spending DESC) AS INTEGER) AS spending_rank
FROM state_mart WHERE va_spending > 0
ORDER BY va_spending DESC, state_name LIMIT 15
