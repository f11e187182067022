-- Nulls in the columns the keyed star schema declares not null, over the warehouse tables.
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
  SELECT epoch_ms(e.ts) AS start_time, e.uid AS user_id FROM e
  JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title WHERE e.page = 'NextSong'
)
SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL SELECT 'songplays', 'start_time', count_if(start_time IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'user_id', count_if(user_id IS NULL) FROM fact
UNION ALL SELECT 'users', 'user_id', count_if(user_id IS NULL) FROM users
UNION ALL SELECT 'songs', 'song_id', count_if(song_id IS NULL) FROM songs
UNION ALL SELECT 'songs', 'title', count_if(title IS NULL) FROM songs
UNION ALL SELECT 'songs', 'duration', count_if(d IS NULL) FROM songs
UNION ALL SELECT 'artists', 'artist_id', count_if(artist_id IS NULL) FROM artists
UNION ALL SELECT 'artists', 'name', count_if(artist_name IS NULL) FROM artists
UNION ALL SELECT 'time', 'start_time', 0
