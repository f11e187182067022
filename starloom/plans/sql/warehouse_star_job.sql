-- Row counts of the seven warehouse tables after a run.
SELECT 'staging_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
  CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
  CAST(registration AS VARCHAR) AS registration, CAST(sessionId AS INTEGER) AS sessionId, song,
  CAST(status AS INTEGER) AS status, epoch_ms(ts) AS ts, userAgent,
  CASE WHEN regexp_full_match(userId, '[0-9]+') THEN CAST(userId AS INTEGER) END AS userId
FROM listen_log
) t0
UNION ALL
SELECT 'staging_songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id,
  CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
  CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
  artist_location, artist_name, song_id, title,
  CAST(round(duration) AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
FROM song_records
) t1
UNION ALL
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT e.ts FROM listen_log e JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
WHERE e.page = 'NextSong'
) f
UNION ALL
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH e AS (
  SELECT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN CAST(userId AS INTEGER) END AS user_id,
    firstName, lastName, gender, level, ts
  FROM listen_log
), v AS (SELECT * FROM e WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM v
QUALIFY ts = max(ts) OVER (PARTITION BY user_id)
) t3
UNION ALL
SELECT 'songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
  CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_records
) t4
UNION ALL
SELECT 'artists' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
  CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude,
  CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_records
) t5
UNION ALL
SELECT 'time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH t AS (
  SELECT DISTINCT epoch_ms(p.ts) AS start_time
  FROM listen_log p JOIN song_records s ON p.artist = s.artist_name AND p.song = s.title
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t
) t6
