SELECT s.state_name, s.va_spending, s.va_spending_per_elderly,
    m.services AS total_medicare_services, round((m.c) * 100) / 100 AS avg_medicare_charge,
    round((CAST(s.va_spending AS DOUBLE) / nullif(m.services, 0)) * 10000) / 10000 AS va_per_medicare_service
FROM state_mart s LEFT JOIN state_dim d ON d.state_name = s.state_name
LEFT JOIN (SELECT state, CAST(sum(total_services) AS BIGINT) AS services,
                  avg(CAST(avg_charge_per_service AS DOUBLE)) AS c
           FROM provider_mart GROUP BY state) m ON m.state = d.state_abbr
WHERE s.va_spending > 0
