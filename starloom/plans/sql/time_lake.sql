-- Lake time table: one row per whole second of every play; weekday as a short name.
WITH t AS (
  SELECT DISTINCT to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS start_time FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, strftime(start_time, '%a') AS weekday,
  CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM t
