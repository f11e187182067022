-- Null and repeated primary keys of each warehouse star table.
WITH st AS (
  SELECT *, CAST(round(duration) AS DECIMAL(18,0)) AS d,
    CAST(round(artist_latitude) AS DECIMAL(18,0)) AS lat, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS lon
  FROM song_records
), songs AS (SELECT DISTINCT song_id, title, artist_id, year, d FROM st),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, lat, lon FROM st),
e AS (
  SELECT *, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN CAST(userId AS INTEGER) END AS uid FROM listen_log
), users AS (
  SELECT DISTINCT uid AS user_id, firstName, lastName, gender, level FROM e
  WHERE uid IS NOT NULL AND ts IS NOT NULL QUALIFY ts = max(ts) OVER (PARTITION BY uid)
), fact AS (
  SELECT epoch_ms(e.ts) AS start_time FROM e JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
  WHERE e.page = 'NextSong'
), time AS (SELECT DISTINCT start_time FROM fact WHERE start_time IS NOT NULL),
k AS (
  SELECT 'songs' AS table_name, 'song_id' AS key_column, song_id AS k FROM songs
  UNION ALL SELECT 'artists', 'artist_id', artist_id FROM artists
  UNION ALL SELECT 'users', 'user_id', CAST(user_id AS VARCHAR) FROM users
  UNION ALL SELECT 'time', 'start_time', CAST(start_time AS VARCHAR) FROM time
), g AS (SELECT table_name, key_column, k, count(*) AS n FROM k GROUP BY ALL)
SELECT table_name, key_column, CAST(sum(n) AS BIGINT) AS row_count,
  CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys
FROM g GROUP BY 1, 2
UNION ALL
SELECT 'songplays', 'songplay_id', count(*), 0, 0 FROM fact
