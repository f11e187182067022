-- Song-play fact: one row per play, serial ids in arrival order, exact song lookup.
WITH first_per_file AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1
), songs AS (
  SELECT * FROM first_per_file WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
), artists AS (
  SELECT * FROM first_per_file WHERE artist_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) = 1
), lookup AS (
  SELECT s.title, a.artist_name AS name, s.duration,
    min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY p.src_file, p.src_line) AS BIGINT) AS songplay_id,
  epoch_ms(p.ts) AS start_time, CAST(p.userId AS INTEGER) AS user_id, p.level,
  l.song_id, l.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location,
  p.userAgent AS user_agent
FROM listen_log p
LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.name AND p.length = l.duration
WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND regexp_full_match(p.userId, '[0-9]+')
