WITH places AS (
    SELECT DISTINCT facility_id, latitude, longitude FROM stage_facilities
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), reached AS (
    SELECT DISTINCT f.facility_id, g.zip_code
    FROM places f, zip_geo g
    WHERE 2 * 3958.8 * asin(sqrt(
        pow(sin((radians(f.latitude) - radians(g.latitude)) / 2), 2)
        + cos(radians(g.latitude)) * cos(radians(f.latitude))
          * pow(sin((radians(f.longitude) - radians(g.longitude)) / 2), 2))) <= 50
), judged AS (
    SELECT facility_id, zip_code, count(*) OVER (PARTITION BY zip_code) > 1 AS shared FROM reached
), weights AS (
    SELECT zip_code, sum(beneficiary_count) AS beneficiaries FROM stage_utilization GROUP BY zip_code
)
SELECT p.facility_id, count(j.zip_code) AS zip_codes,
    count(*) FILTER (j.shared) AS shared_zip_codes,
    CASE WHEN count(j.zip_code) > 0 THEN count(*) FILTER (j.shared) / count(j.zip_code) END AS overlap_share,
    CAST(coalesce(sum(w.beneficiaries), 0) AS BIGINT) AS beneficiaries,
    CAST(coalesce(sum(w.beneficiaries) FILTER (NOT j.shared), 0) AS BIGINT) AS sole_beneficiaries
FROM (SELECT DISTINCT facility_id FROM places) p
LEFT JOIN judged j USING (facility_id) LEFT JOIN weights w ON w.zip_code = j.zip_code
GROUP BY p.facility_id
