-- Plays that break the hourly load's not-null or length rules, one row per rule broken.
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
r AS (
  SELECT src_file, src_line, 'null_user' AS reason FROM p WHERE coalesce(userId, '') = ''
  UNION ALL SELECT src_file, src_line, 'null_time' FROM p WHERE ts IS NULL
  UNION ALL SELECT src_file, src_line, 'long_text' FROM p
  WHERE length(location) > 256 OR length(userAgent) > 256 OR length(level) > 256
    OR length(artist) > 256 OR length(song) > 256
)
SELECT DISTINCT src_file, src_line, reason FROM r
