SELECT state, count(zip_code) AS zip_codes_with_providers,
    CAST(sum(n) AS BIGINT) AS total_providers, round((avg(n)) * 10) / 10 AS avg_providers_per_zip,
    max(n) AS max_providers_in_zip, round((stddev_samp(n)) * 10) / 10 AS stddev_providers
FROM (SELECT state, zip_code, count(DISTINCT npi) AS n FROM provider_mart GROUP BY state, zip_code)
GROUP BY state ORDER BY total_providers DESC, state LIMIT 20
