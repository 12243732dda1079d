SELECT state_name, total_population, elderly_population, va_spending,
    round((CAST(elderly_population * 100 AS DOUBLE) / nullif(total_population, 0)) * 100) / 100 AS pct_elderly, va_spending_per_elderly,
    CASE WHEN CAST(va_spending_per_elderly AS DOUBLE) >
              (SELECT avg(CAST(va_spending_per_elderly AS DOUBLE)) FROM state_mart)
         THEN 'Above Average' ELSE 'Below Average' END AS vs_national_avg
FROM state_mart WHERE va_spending > 0
