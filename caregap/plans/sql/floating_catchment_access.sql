WITH zips AS (
    SELECT g.zip_code, g.latitude, g.longitude,
        coalesce((SELECT sum(population_65plus) FROM stage_population p WHERE p.county_fips = g.county_fips)
                 / count(*) OVER (PARTITION BY g.county_fips), 0)::DOUBLE AS elderly_population,
        (SELECT count(DISTINCT npi) FROM stage_utilization u WHERE u.zip_code = g.zip_code) AS providers
    FROM zip_geo g WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL
),
near AS (
    SELECT a.zip_code AS supplier, b.zip_code AS resident, b.elderly_population, a.providers
    FROM zips a, zips b
    WHERE 2 * 3958.8 * asin(sqrt(
        pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) <= 50
),
supply AS (
    SELECT supplier, any_value(providers) / nullif(sum(elderly_population), 0) AS per_resident
    FROM near GROUP BY supplier
)
SELECT zip_code, elderly_population, providers, coalesce(
    (SELECT 1000 * sum(per_resident) FROM near JOIN supply USING (supplier) WHERE resident = zip_code), 0)
    AS providers_per_1000_elderly
FROM zips
