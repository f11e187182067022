-- Arrivals fact: renamed, dates decoded, codes cast to int; no rows filtered.
WITH clean AS (
  SELECT CAST(trunc(cicid) AS INTEGER) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS year,
    CAST(trunc(i94mon) AS INTEGER) AS month, CAST(trunc(i94cit) AS INTEGER) AS country_code1,
    CAST(trunc(i94res) AS INTEGER) AS country_code2, i94port AS port_of_entry,
    DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
    CAST(trunc(i94mode) AS INTEGER) AS mode_of_arrival, i94addr AS state_or_terr,
    DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS departure_date,
    CAST(trunc(i94bir) AS INTEGER) AS age, CAST(trunc(i94visa) AS INTEGER) AS VISA,
    entdepa AS arrival_flag, entdepd AS departure_flag, matflag AS match_flag,
    CAST(trunc(biryear) AS INTEGER) AS birth_year,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS date_added,
    gender, airline AS incoming_airline, admnum AS admission_number, fltno AS flight_number,
    visatype AS visa_type, occup AS occupation, entdepu AS update_flag, insnum AS ins_number
  FROM arrivals
)
SELECT * EXCLUDE (occupation, update_flag, ins_number) FROM clean
