-- Time dimension over the start times of matched plays; Sunday is 0.
WITH t AS (
  SELECT DISTINCT epoch_ms(p.ts) AS start_time
  FROM listen_log p JOIN song_records s ON p.artist = s.artist_name AND p.song = s.title
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t
