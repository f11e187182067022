-- US airport lookup: state from the region code, integer elevation.
SELECT ident, type, name, CAST(trunc(TRY_CAST(elevation_ft AS DOUBLE)) AS INTEGER) AS elevation_ft,
  municipality, gps_code, iata_code, local_code, coordinates,
  CASE WHEN strpos(iso_region, '-') > 0 THEN regexp_extract(iso_region, '^[^-]*-([^-]*)', 1) END AS state_code
FROM airport_codes WHERE iso_country = 'US'
