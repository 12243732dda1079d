SELECT raw_npi, CASE WHEN length(d) >= 10 THEN d ELSE lpad(d, 10, '0') END AS npi
FROM (SELECT DISTINCT Rndrng_NPI AS raw_npi, nullif(regexp_replace(Rndrng_NPI, '[^0-9]', '', 'g'), '') AS d
      FROM provider_lines WHERE Rndrng_NPI IS NOT NULL)
