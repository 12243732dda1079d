SELECT state_name, va_spending, elderly_population,
    'Single snapshot over all fiscal years; see spending_trend for change' AS note
FROM state_mart WHERE va_spending > 0 ORDER BY va_spending DESC, state_name LIMIT 10
