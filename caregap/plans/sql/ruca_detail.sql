SELECT ruca_code, CASE
    WHEN ruca_code IN (1, 1.1) THEN 'Metropolitan - Urban core'
    WHEN ruca_code IN (2, 2.1) THEN 'Metropolitan - Suburban'
    WHEN ruca_code = 3 THEN 'Metropolitan - Large town'
    WHEN ruca_code IN (4, 4.1) THEN 'Micropolitan - Urban core'
    WHEN ruca_code IN (5, 5.1) THEN 'Micropolitan - Suburban'
    WHEN ruca_code = 6 THEN 'Micropolitan - Large town'
    WHEN ruca_code IN (7, 7.1) THEN 'Small town - Low commuting'
    WHEN ruca_code IN (7.2, 7.3, 7.4) THEN 'Small town - High commuting'
    WHEN ruca_code IN (8, 8.1) THEN 'Rural - Low commuting'
    WHEN ruca_code IN (8.2, 8.3, 8.4) THEN 'Rural - High commuting'
    WHEN ruca_code IN (9, 9.1, 9.2) THEN 'Rural - Primary flow to tract outside UA/UC'
    WHEN ruca_code IN (10, 10.1, 10.2, 10.3, 10.4, 10.5, 10.6) THEN 'Rural - No commuting'
    ELSE 'Unknown' END AS label
FROM (SELECT DISTINCT CAST(RUCA1 AS DOUBLE) AS ruca_code FROM ruca_zips)
