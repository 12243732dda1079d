WITH classes AS (SELECT DISTINCT zip_code, classification FROM stage_ruca WHERE zip_code IS NOT NULL),
counts AS (
    SELECT u.state, coalesce(c.classification, 'Unknown') AS classification, u.year,
        count(DISTINCT u.npi) AS providers
    FROM stage_utilization u LEFT JOIN classes c ON u.zip_code = c.zip_code
    GROUP BY ALL
)
SELECT t.state, t.classification, t.year, t.providers, CAST(t.providers - p.providers AS BIGINT) AS change
FROM counts t LEFT JOIN counts p
  ON p.state IS NOT DISTINCT FROM t.state AND p.classification = t.classification AND p.year = t.year - 1
