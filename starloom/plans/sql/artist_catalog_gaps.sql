-- Artists of whose played songs more than half have no song record.
WITH plays AS (
  SELECT artist, song, userId, NOT EXISTS (
    SELECT 1 FROM song_records r WHERE r.title = l.song AND r.artist_name = l.artist) AS missing
  FROM listen_log l WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
)
SELECT artist, count(DISTINCT song) AS played_songs,
  count(DISTINCT song) FILTER (missing) AS missing_songs, count(*) AS plays,
  count(*) FILTER (missing) AS missing_plays,
  count(DISTINCT userId) FILTER (missing AND userId <> '') AS listeners
FROM plays GROUP BY artist
HAVING count(DISTINCT song) FILTER (missing) * 2 > count(DISTINCT song)
ORDER BY missing_plays DESC, artist
