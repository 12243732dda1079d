WITH RECURSIVE zips AS (
    SELECT zip_code, latitude, longitude FROM zip_geo
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND zip_code IN (SELECT zip_code FROM zip_mart WHERE priority_tier = 'High Priority')
),
near AS (
    SELECT a.zip_code AS a, b.zip_code AS b
    FROM zips a, zips b
    WHERE 2 * 3958.8 * asin(sqrt(
        pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) <= 15
),
reached AS (
    SELECT a, b FROM near
    UNION
    SELECT r.a, n.b FROM reached r JOIN near n ON r.b = n.a
),
regions AS (SELECT a AS zip_code, min(b) AS region_id FROM reached GROUP BY a),
distances AS (
    SELECT g.zip_code, min(2 * 3958.8 * asin(sqrt(
        pow(sin((radians(f.latitude) - radians(g.latitude)) / 2), 2)
        + cos(radians(g.latitude)) * cos(radians(f.latitude))
          * pow(sin((radians(f.longitude) - radians(g.longitude)) / 2), 2)))) AS miles
    FROM zips g, stage_facilities f
    WHERE f.latitude IS NOT NULL AND f.longitude IS NOT NULL
    GROUP BY g.zip_code
)
SELECT region_id, count(*) AS zip_codes,
    (SELECT count(DISTINCT npi) FROM stage_utilization u JOIN regions s USING (zip_code)
     WHERE s.region_id = r.region_id) AS providers,
    coalesce((SELECT sum(beneficiary_count) FROM stage_utilization u JOIN regions s USING (zip_code)
              WHERE s.region_id = r.region_id), 0)::BIGINT AS beneficiaries,
    min(miles) AS nearest_facility_miles
FROM regions r LEFT JOIN distances USING (zip_code)
GROUP BY region_id
