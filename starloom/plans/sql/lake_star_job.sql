-- Row counts of the five lake datasets after a run.
SELECT 'songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL
) t0
UNION ALL
SELECT 'artists' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
) t1
UNION ALL
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL
) t2
UNION ALL
SELECT 'time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH t AS (
  SELECT DISTINCT to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS start_time FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, strftime(start_time, '%a') AS weekday,
  CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM t
) t3
UNION ALL
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT e.ts FROM listen_log e JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
WHERE e.page = 'NextSong'
) f
