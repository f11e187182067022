-- Hourly staging of the log files named for the run date (the first day with a file).
WITH f AS (
  SELECT *, TRY_CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_day FROM listen_log
)
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
  lastName AS lastname, CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
  CAST(round(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS INTEGER) AS sessionid,
  song, CAST(status AS INTEGER) AS status, ts, userAgent AS useragent,
  CASE WHEN regexp_full_match(userId, '[0-9]+') THEN CAST(userId AS INTEGER) END AS userid
FROM f WHERE file_day = (SELECT min(file_day) FROM f)
