-- Percent null of 24 cleaned arrival columns, half up to two decimals.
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
SELECT 'state_or_terr' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(state_or_terr IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'update_flag' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(update_flag IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'cicid' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(cicid IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'year' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(year IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'month' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(month IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'country_code1' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(country_code1 IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'country_code2' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(country_code2 IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'arrival_date' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(arrival_date IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'mode_of_arrival' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(mode_of_arrival IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'departure_date' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(departure_date IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'age' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(age IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'VISA' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(VISA IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'occupation' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(occupation IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'arrival_flag' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(arrival_flag IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'departure_flag' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(departure_flag IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'match_flag' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(match_flag IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'birth_year' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(birth_year IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'date_added' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(date_added IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'gender' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(gender IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'ins_number' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(ins_number IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'incoming_airline' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(incoming_airline IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'admission_number' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(admission_number IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'flight_number' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(flight_number IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
UNION ALL
SELECT 'visa_type' AS column_name, CASE WHEN n > 0 THEN CAST(CAST((count_if(visa_type IS NULL) * 20000 + n) // (2 * n) AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) END AS null_percent FROM clean, (SELECT count(*) AS n FROM clean) t GROUP BY n
