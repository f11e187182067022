-- Distinct known users per play location of the warehouse fact.
WITH e AS (
  SELECT *, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN CAST(userId AS INTEGER) END AS uid FROM listen_log
), fact AS (
  SELECT e.uid AS user_id, e.location FROM e JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
  WHERE e.page = 'NextSong'
), known AS (SELECT DISTINCT uid FROM e WHERE uid IS NOT NULL AND ts IS NOT NULL)
SELECT location, count(DISTINCT user_id) AS users FROM fact WHERE user_id IN (SELECT uid FROM known)
GROUP BY location ORDER BY users DESC, location NULLS FIRST
