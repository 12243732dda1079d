WITH nearest AS (SELECT zip_code, b.facility_id AS facility_id, b.distance_miles AS distance_miles
FROM (
    SELECT g.zip_code,
        min({'distance_miles': 2 * 3958.8 * asin(sqrt(
                pow(sin((radians(f.latitude) - radians(g.latitude)) / 2), 2)
                + cos(radians(g.latitude)) * cos(radians(f.latitude))
                  * pow(sin((radians(f.longitude) - radians(g.longitude)) / 2), 2))),
             'facility_id': f.facility_id}) AS b
    FROM zip_geo g, (SELECT DISTINCT facility_id, latitude, longitude FROM stage_facilities
                     WHERE latitude IS NOT NULL AND longitude IS NOT NULL) f
    WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL
    GROUP BY g.zip_code
)),
providers AS (
    SELECT g.county_fips, count(DISTINCT u.npi) AS p
    FROM stage_utilization u JOIN zip_geo g ON u.zip_code = g.zip_code GROUP BY g.county_fips
),
distance AS (
    SELECT g.county_fips, avg(n.distance_miles) AS mean_distance
    FROM nearest n JOIN zip_geo g ON n.zip_code = g.zip_code GROUP BY g.county_fips
),
scored AS (
    SELECT c.county_fips, CAST(coalesce(p.p, 0) AS DOUBLE) * 1000 / c.population_65plus AS provider_rate,
        d.mean_distance
    FROM county_mart c LEFT JOIN providers p ON p.county_fips = c.county_fips
    JOIN distance d ON d.county_fips = c.county_fips
    WHERE c.population_65plus > 0
)
SELECT county_fips, provider_rate, mean_distance, s AS access_score,
    CASE WHEN s < 100.0 / 3 THEN 'Low Access' WHEN s < 200.0 / 3 THEN 'Medium Access' ELSE 'High Access' END AS access_tier
FROM (SELECT *, 100 * (percent_rank() OVER (ORDER BY provider_rate)
                     + percent_rank() OVER (ORDER BY mean_distance DESC)) / 2 AS s FROM scored)
