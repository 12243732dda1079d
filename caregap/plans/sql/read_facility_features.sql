SELECT attributes.StationID AS StationID, attributes.StationName AS StationName,
    attributes.StationType AS StationType, attributes.address1 AS address1, attributes.City AS City,
    attributes.State AS State, attributes.Zip AS Zip, attributes.Phone AS Phone,
    CAST(geometry.x AS DOUBLE) AS longitude, CAST(geometry.y AS DOUBLE) AS latitude,
    DATE '2025-01-01' AS load_date
FROM facility_features
