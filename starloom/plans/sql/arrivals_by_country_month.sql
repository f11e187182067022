-- Arrivals per month and citizenship country, with the country name.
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
, country AS (
  SELECT CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS country_code, label AS country FROM codes WHERE format = 'i94cntyl'
), a AS (SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
  CAST(trunc(i94cit) AS INTEGER) AS country_code1 FROM arrivals)
SELECT a.year, a.month, a.country_code1, c.country, count(*) AS arrivals
FROM a LEFT JOIN country c ON a.country_code1 = c.country_code GROUP BY ALL
