-- Row count of every registered model view.
SELECT 'songs' AS view_name, count(*) AS row_count FROM (
WITH first_per_file AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1
)
SELECT song_id, title, artist_id, year, duration
FROM first_per_file
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
) t0
UNION ALL
SELECT 'artists' AS view_name, count(*) AS row_count FROM (
WITH first_per_file AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1
)
SELECT artist_id, artist_name AS name, artist_location AS location,
  CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS latitude,
  CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS longitude
FROM first_per_file
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) = 1
) t1
UNION ALL
SELECT 'users' AS view_name, count(*) AS row_count FROM (
SELECT CAST(userId AS INTEGER) AS user_id,
  first(firstName ORDER BY src_file, src_line) AS first_name,
  first(lastName ORDER BY src_file, src_line) AS last_name,
  first(gender ORDER BY src_file, src_line) AS gender,
  last(level ORDER BY src_file, src_line) AS level
FROM listen_log
WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
GROUP BY 1
) t2
UNION ALL
SELECT 'time' AS view_name, count(*) AS row_count FROM (
WITH t AS (
  SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM t
) t3
UNION ALL
SELECT 'songplays' AS view_name, count(*) AS row_count FROM (
WITH first_per_file AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1
), songs AS (
  SELECT * FROM first_per_file WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
), artists AS (
  SELECT * FROM first_per_file WHERE artist_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) = 1
), lookup AS (
  SELECT s.title, a.artist_name AS name, s.duration,
    min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY p.src_file, p.src_line) AS BIGINT) AS songplay_id,
  epoch_ms(p.ts) AS start_time, CAST(p.userId AS INTEGER) AS user_id, p.level,
  l.song_id, l.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location,
  p.userAgent AS user_agent
FROM listen_log p
LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.name AND p.length = l.duration
WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND regexp_full_match(p.userId, '[0-9]+')
) t4
UNION ALL
SELECT 'arrivals' AS view_name, count(*) AS row_count FROM (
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
) t5
UNION ALL
SELECT 'country' AS view_name, count(*) AS row_count FROM (
WITH codes_a AS (
  SELECT file_name, line_no, regexp_replace(line, '/\*.*?\*/', ' ', 'g') AS t FROM label_file_lines
), codes_b AS (
  SELECT *, strpos(t, '/*') AS open_at, strpos(t, '*/') AS close_at FROM codes_a
), codes_c AS (
  SELECT *, coalesce(sum(CASE WHEN open_at > 0 THEN 1 ELSE 0 END) OVER w
      - sum(CASE WHEN close_at > 0 THEN 1 ELSE 0 END) OVER w, 0) > 0 AS in_comment
  FROM codes_b
  WINDOW w AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), codes_d AS (
  SELECT *, CASE WHEN in_comment THEN (CASE WHEN close_at > 0 THEN substr(t, close_at + 2) ELSE '' END)
    ELSE t END AS code0 FROM codes_c
), codes_e AS (
  SELECT file_name, line_no,
    CASE WHEN strpos(code0, '/*') > 0 THEN substr(code0, 1, strpos(code0, '/*') - 1) ELSE code0 END AS code
  FROM codes_d
), codes_f AS (
  SELECT *, lower(nullif(regexp_extract(code, '^[ \t]*(?i:value)[ \t]+\$?([A-Za-z0-9_]+)', 1), '')) AS header,
    regexp_matches(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$') AS is_entry,
    (regexp_matches(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$') AND regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 4) = ';')
      OR regexp_matches(code, '^[ \t]*;[ \t]*$') AS ends
  FROM codes_e
), codes_g AS (
  SELECT *,
    max(CASE WHEN header IS NOT NULL THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opened,
    max(CASE WHEN ends THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed,
    last_value(header IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS format
  FROM codes_f
), codes AS (
  SELECT file_name, line_no, format,
    coalesce(nullif(regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 2), ''), regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 1)) AS code,
    regexp_replace(replace(regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 3), '''''', ''''), '^[ \t]+|[ \t]+$', '', 'g') AS label
  FROM codes_g
  WHERE opened IS NOT NULL AND (closed IS NULL OR closed < opened) AND is_entry AND header IS NULL
)
SELECT CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS country_code, label AS country FROM codes WHERE format = 'i94cntyl'
) t6
UNION ALL
SELECT 'port' AS view_name, count(*) AS row_count FROM (
WITH codes_a AS (
  SELECT file_name, line_no, regexp_replace(line, '/\*.*?\*/', ' ', 'g') AS t FROM label_file_lines
), codes_b AS (
  SELECT *, strpos(t, '/*') AS open_at, strpos(t, '*/') AS close_at FROM codes_a
), codes_c AS (
  SELECT *, coalesce(sum(CASE WHEN open_at > 0 THEN 1 ELSE 0 END) OVER w
      - sum(CASE WHEN close_at > 0 THEN 1 ELSE 0 END) OVER w, 0) > 0 AS in_comment
  FROM codes_b
  WINDOW w AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), codes_d AS (
  SELECT *, CASE WHEN in_comment THEN (CASE WHEN close_at > 0 THEN substr(t, close_at + 2) ELSE '' END)
    ELSE t END AS code0 FROM codes_c
), codes_e AS (
  SELECT file_name, line_no,
    CASE WHEN strpos(code0, '/*') > 0 THEN substr(code0, 1, strpos(code0, '/*') - 1) ELSE code0 END AS code
  FROM codes_d
), codes_f AS (
  SELECT *, lower(nullif(regexp_extract(code, '^[ \t]*(?i:value)[ \t]+\$?([A-Za-z0-9_]+)', 1), '')) AS header,
    regexp_matches(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$') AS is_entry,
    (regexp_matches(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$') AND regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 4) = ';')
      OR regexp_matches(code, '^[ \t]*;[ \t]*$') AS ends
  FROM codes_e
), codes_g AS (
  SELECT *,
    max(CASE WHEN header IS NOT NULL THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opened,
    max(CASE WHEN ends THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed,
    last_value(header IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS format
  FROM codes_f
), codes AS (
  SELECT file_name, line_no, format,
    coalesce(nullif(regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 2), ''), regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 1)) AS code,
    regexp_replace(replace(regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 3), '''''', ''''), '^[ \t]+|[ \t]+$', '', 'g') AS label
  FROM codes_g
  WHERE opened IS NOT NULL AND (closed IS NULL OR closed < opened) AND is_entry AND header IS NULL
)
, ports AS (
  SELECT c.code AS port_code, coalesce(f.label, c.label) AS label
  FROM codes c LEFT JOIN port_label_fixes f ON c.code = f.port_code WHERE c.format = 'i94prtl'
), split AS (
  SELECT port_code,
    regexp_replace(split_part(label, ',', 1), '^[ \t]+|[ \t]+$', '', 'g') AS port_name,
    regexp_replace(substr(label, strpos(label, ',') + 1), '^[ \t]+|[ \t]+$', '', 'g') AS rest
  FROM ports WHERE strpos(label, ',') > 0
), dim_port AS (
  SELECT port_code, port_name,
    CASE WHEN strpos(rest, ' ') > 0 THEN substr(rest, 1, strpos(rest, ' ') - 1) ELSE rest END AS state_code,
    nullif(CASE WHEN strpos(rest, ' ') > 0
      THEN regexp_replace(substr(rest, strpos(rest, ' ') + 1), '^[ \t]+|[ \t]+$', '', 'g') ELSE '' END, '') AS extra_info
  FROM split
  WHERE (CASE WHEN strpos(rest, ' ') > 0 THEN substr(rest, 1, strpos(rest, ' ') - 1) ELSE rest END)
    IN (SELECT code FROM codes WHERE format = 'i94addrl' AND code <> '99')
)
SELECT port_code, port_name, state_code, extra_info FROM dim_port
) t7
UNION ALL
SELECT 'state' AS view_name, count(*) AS row_count FROM (
WITH codes_a AS (
  SELECT file_name, line_no, regexp_replace(line, '/\*.*?\*/', ' ', 'g') AS t FROM label_file_lines
), codes_b AS (
  SELECT *, strpos(t, '/*') AS open_at, strpos(t, '*/') AS close_at FROM codes_a
), codes_c AS (
  SELECT *, coalesce(sum(CASE WHEN open_at > 0 THEN 1 ELSE 0 END) OVER w
      - sum(CASE WHEN close_at > 0 THEN 1 ELSE 0 END) OVER w, 0) > 0 AS in_comment
  FROM codes_b
  WINDOW w AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), codes_d AS (
  SELECT *, CASE WHEN in_comment THEN (CASE WHEN close_at > 0 THEN substr(t, close_at + 2) ELSE '' END)
    ELSE t END AS code0 FROM codes_c
), codes_e AS (
  SELECT file_name, line_no,
    CASE WHEN strpos(code0, '/*') > 0 THEN substr(code0, 1, strpos(code0, '/*') - 1) ELSE code0 END AS code
  FROM codes_d
), codes_f AS (
  SELECT *, lower(nullif(regexp_extract(code, '^[ \t]*(?i:value)[ \t]+\$?([A-Za-z0-9_]+)', 1), '')) AS header,
    regexp_matches(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$') AS is_entry,
    (regexp_matches(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$') AND regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 4) = ';')
      OR regexp_matches(code, '^[ \t]*;[ \t]*$') AS ends
  FROM codes_e
), codes_g AS (
  SELECT *,
    max(CASE WHEN header IS NOT NULL THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opened,
    max(CASE WHEN ends THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed,
    last_value(header IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS format
  FROM codes_f
), codes AS (
  SELECT file_name, line_no, format,
    coalesce(nullif(regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 2), ''), regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 1)) AS code,
    regexp_replace(replace(regexp_extract(code, '^[ \t]*(?:''([^'']*)''|([0-9]+))[ \t]*=[ \t]*''(.*)''[ \t]*(;)?[ \t]*$', 3), '''''', ''''), '^[ \t]+|[ \t]+$', '', 'g') AS label
  FROM codes_g
  WHERE opened IS NOT NULL AND (closed IS NULL OR closed < opened) AND is_entry AND header IS NULL
)
SELECT code AS state_code, label AS state_name FROM codes WHERE format = 'i94addrl'
) t8
UNION ALL
SELECT 'airport' AS view_name, count(*) AS row_count FROM (
SELECT ident, type, name, CAST(trunc(TRY_CAST(elevation_ft AS DOUBLE)) AS INTEGER) AS elevation_ft,
  municipality, gps_code, iata_code, local_code, coordinates,
  CASE WHEN strpos(iso_region, '-') > 0 THEN regexp_extract(iso_region, '^[^-]*-([^-]*)', 1) END AS state_code
FROM airport_codes WHERE iso_country = 'US'
) t9
UNION ALL
SELECT 'city' AS view_name, count(*) AS row_count FROM (
WITH dim_city AS (
  SELECT upper(city) AS City, upper(state) AS State,
    CAST(trunc(TRY_CAST(foreign_born AS DOUBLE)) AS INTEGER) AS "Foreign-born", race AS Race,
    CAST(trunc(TRY_CAST(count AS DOUBLE)) AS INTEGER) AS Count,
    TRY_CAST(median_age AS DOUBLE) AS Median_Age,
    CAST(trunc(TRY_CAST(male_population AS DOUBLE)) AS INTEGER) AS Male_Population,
    CAST(trunc(TRY_CAST(female_population AS DOUBLE)) AS INTEGER) AS Female_Population,
    CAST(trunc(TRY_CAST(total_population AS DOUBLE)) AS INTEGER) AS Total_Population,
    CAST(trunc(TRY_CAST(number_of_veterans AS DOUBLE)) AS INTEGER) AS Number_of_Veterans,
    TRY_CAST(average_household_size AS DOUBLE) AS Average_Household_Size
  FROM city_demographics
)
SELECT * FROM dim_city
) t10
