-- The two shipped checks over the hourly fact: not empty, and no play without a song id.
WITH p AS (
  SELECT * FROM listen_log WHERE page = 'NextSong'
), s AS (
  SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS d, song_id FROM song_records
), f AS (
  SELECT s.song_id FROM p LEFT JOIN s
    ON p.song = s.title AND p.artist = s.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = s.d
)
SELECT 'fact_not_empty' AS check_name, count(*) AS actual, '>' AS operation, CAST(0 AS BIGINT) AS expected, count(*) > 0 AS passed FROM f
UNION ALL
SELECT 'no_null_songid', count_if(song_id IS NULL), '=', 0, count_if(song_id IS NULL) = 0 FROM f
