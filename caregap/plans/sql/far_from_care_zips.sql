WITH nearest AS (
SELECT zip_code, b.facility_id AS facility_id, b.distance_miles AS distance_miles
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
)
)
SELECT z.zip_code, z.state, z.classification, z.medicare_provider_count, z.beneficiary_count,
    z.priority_tier, n.facility_id AS nearest_facility_id,
    round(n.distance_miles * 10) / 10 AS distance_miles
FROM zip_mart z JOIN nearest n ON z.zip_code = n.zip_code
WHERE n.distance_miles > 50
