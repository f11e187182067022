-- Row counts of the five tables an upsert run writes to an empty destination.
SELECT 'songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH first_per_file AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1
)
SELECT song_id, title, artist_id, year, duration
FROM first_per_file
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
) t0
UNION ALL
SELECT 'artists' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH first_per_file AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1
)
SELECT artist_id, artist_name AS name, artist_location AS location,
  CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS latitude,
  CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS longitude
FROM first_per_file
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) = 1
) t1
UNION ALL
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT CAST(userId AS INTEGER) AS user_id,
  first(firstName ORDER BY src_file, src_line) AS first_name,
  first(lastName ORDER BY src_file, src_line) AS last_name,
  first(gender ORDER BY src_file, src_line) AS gender,
  last(level ORDER BY src_file, src_line) AS level
FROM listen_log
WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
GROUP BY 1
) t2
UNION ALL
SELECT 'time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH t AS (
  SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM t
) t3
UNION ALL
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
) t4
