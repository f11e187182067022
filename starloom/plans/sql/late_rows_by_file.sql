-- Per log file: rows, rows from an earlier day, and the largest lateness in hours.
WITH f AS (
  SELECT *, TRY_CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date FROM listen_log
), g AS (
  SELECT *, epoch_ms(CAST(file_date AS TIMESTAMP)) AS day_ms FROM f
)
SELECT src_file, file_date, count(*) AS rows, count(*) FILTER (WHERE ts < day_ms) AS late_rows,
  max(CASE WHEN ts < day_ms THEN day_ms - ts END) / 3600000.0 AS max_late_hours
FROM g GROUP BY src_file, file_date
