SELECT state_name, va_spending AS total_va_spending, total_population AS population,
    elderly_population AS seniors, va_spending_per_elderly AS spending_per_senior, counties_with_spending AS counties
FROM state_mart ORDER BY va_spending DESC, state_name LIMIT 5
