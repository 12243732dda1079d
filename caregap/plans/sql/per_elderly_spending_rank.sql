SELECT state_name, elderly_population, va_spending_per_elderly,
    CAST(rank() OVER (ORDER BY va_spending_per_elderly DESC NULLS LAST) AS INTEGER) AS spending_rank
FROM state_mart WHERE elderly_population > 100000
