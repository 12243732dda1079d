SELECT 'Total VA Spending' AS metric, round((sum(va_spending)) * 100) / 100 AS value, '$' AS unit FROM state_mart
UNION ALL SELECT 'States with VA Spending', CAST(count(*) FILTER (WHERE va_spending > 0) AS DOUBLE), 'states' FROM state_mart
UNION ALL SELECT 'Average VA Spending per Elderly',
    round((avg(CAST(va_spending_per_elderly AS DOUBLE)) FILTER (WHERE va_spending > 0)) * 100) / 100, '$' FROM state_mart
UNION ALL SELECT 'Total Medicare Services', CAST(sum(total_services) AS DOUBLE), 'services' FROM provider_mart
UNION ALL SELECT 'Average Medicare Charge',
    round((avg(CAST(avg_charge_per_service AS DOUBLE)) FILTER (WHERE avg_charge_per_service > 0)) * 100) / 100, '$' FROM provider_mart
