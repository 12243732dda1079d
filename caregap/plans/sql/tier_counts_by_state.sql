SELECT state, priority_tier, count(*) AS zip_count FROM zip_mart GROUP BY state, priority_tier
