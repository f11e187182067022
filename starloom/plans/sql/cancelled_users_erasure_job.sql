-- Rows of the stored listening tables before and after erasing what users did up to their last cancellation.
WITH ends AS (
  SELECT userId, max(ts) AS until FROM listen_log
  WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL AND userId <> '' GROUP BY userId
), events AS (
  SELECT l.*, NOT coalesce(until IS NOT NULL AND (ts IS NULL OR ts <= until), false) AS stays
  FROM listen_log l LEFT JOIN ends USING (userId)
), plays AS (
  SELECT * FROM events WHERE page = 'NextSong'
), users AS (
  SELECT userId, firstName, lastName, gender, level, bool_or(stays) AS stays FROM plays WHERE userId IS NOT NULL GROUP BY ALL
), times AS (
  SELECT ts // 1000 AS s, bool_or(stays) AS stays FROM plays WHERE ts IS NOT NULL GROUP BY ALL
), songplays AS (
  SELECT p.stays FROM plays p JOIN song_records r ON p.artist = r.artist_name AND p.song = r.title
)
SELECT 'events' AS table_name, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after FROM events
UNION ALL SELECT 'users', count(*), count(*) FILTER (stays) FROM users
UNION ALL SELECT 'time', count(*), count(*) FILTER (stays) FROM times
UNION ALL SELECT 'songplays', count(*), count(*) FILTER (stays) FROM songplays
