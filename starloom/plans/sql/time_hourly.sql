-- Hourly time table: one row per fact row, month and weekday (Sunday 0) as digit text.
WITH p AS (
  SELECT to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS st, song, artist, length FROM listen_log WHERE page = 'NextSong'
), s AS (
  SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS d FROM song_records
), f AS (
  SELECT p.st AS start_time FROM p LEFT JOIN s
    ON p.song = s.title AND p.artist = s.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = s.d
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM f
