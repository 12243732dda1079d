SELECT raw_zip, lpad(substr(nullif(regexp_replace(raw_zip, '[^0-9]', '', 'g'), ''), 1, 5), 5, '0') AS zip_code
FROM (SELECT Rndrng_Prvdr_Zip5 AS raw_zip FROM provider_lines
      UNION SELECT ZIP_CODE FROM ruca_zips
      UNION SELECT attributes.Zip FROM facility_features)
WHERE raw_zip IS NOT NULL
