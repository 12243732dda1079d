SELECT ruca_code, CASE
    WHEN ruca_code IN (1, 1.1, 2, 2.1, 3) THEN 'Metropolitan'
    WHEN ruca_code IN (4, 4.1, 5, 5.1, 6) THEN 'Micropolitan'
    WHEN ruca_code IN (7, 7.1, 7.2, 7.3, 7.4) THEN 'Small Town'
    WHEN ruca_code IN (8, 8.1, 8.2, 8.3, 8.4, 9, 9.1, 9.2, 10, 10.1, 10.2, 10.3, 10.4, 10.5, 10.6) THEN 'Rural'
    ELSE 'Unknown' END AS category
FROM (SELECT DISTINCT CAST(RUCA1 AS DOUBLE) AS ruca_code FROM ruca_zips)
