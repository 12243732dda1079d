SELECT state, count(*) AS underserved_zip_codes,
    CAST(sum(beneficiary_count) AS BIGINT) AS affected_beneficiaries
FROM zip_mart WHERE priority_tier = 'High Priority' GROUP BY state
ORDER BY affected_beneficiaries DESC, state LIMIT 10
