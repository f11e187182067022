-- Summary of the six immigration model tables written by one run.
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
), counts AS (
  SELECT 'arrivals' AS table_name, (SELECT count(*) FROM arrivals) AS row_count, 22 AS column_count
  UNION ALL SELECT 'country', (SELECT count(*) FROM codes WHERE format = 'i94cntyl'), 2
  UNION ALL SELECT 'port', (SELECT count(*) FROM dim_port), 4
  UNION ALL SELECT 'state', (SELECT count(*) FROM codes WHERE format = 'i94addrl'), 2
  UNION ALL SELECT 'airport', (SELECT count(*) FROM airport_codes WHERE iso_country = 'US'), 10
  UNION ALL SELECT 'city', (SELECT count(*) FROM city_demographics), 11
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, row_count = 0 AS is_empty, CAST(column_count AS INTEGER) AS column_count FROM counts
