SELECT source_file, count(*) AS line_count, count(DISTINCT Rndrng_NPI) AS raw_provider_ids
FROM provider_lines GROUP BY source_file
