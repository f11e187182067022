-- Distinct users who played the most played artist name (ties: smallest name).
WITH e AS (
  SELECT *, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN CAST(userId AS INTEGER) END AS uid FROM listen_log
), target AS (
  SELECT artist FROM e WHERE page = 'NextSong' AND artist IS NOT NULL
  GROUP BY artist ORDER BY count(*) DESC, artist LIMIT 1
), fact AS (
  SELECT e.uid AS user_id, s.artist_id FROM e JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
  WHERE e.page = 'NextSong'
), users AS (
  SELECT DISTINCT uid AS user_id, firstName AS first_name, lastName AS last_name FROM e
  WHERE uid IS NOT NULL AND ts IS NOT NULL QUALIFY ts = max(ts) OVER (PARTITION BY uid)
), artists AS (
  SELECT DISTINCT artist_id FROM song_records WHERE artist_name = (SELECT artist FROM target)
)
SELECT DISTINCT u.user_id, u.first_name, u.last_name
FROM fact f JOIN users u ON f.user_id = u.user_id JOIN artists a ON f.artist_id = a.artist_id
