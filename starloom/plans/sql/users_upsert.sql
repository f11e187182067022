-- User dimension: names and gender from the first play, level from the last.
SELECT CAST(userId AS INTEGER) AS user_id,
  first(firstName ORDER BY src_file, src_line) AS first_name,
  first(lastName ORDER BY src_file, src_line) AS last_name,
  first(gender ORDER BY src_file, src_line) AS gender,
  last(level ORDER BY src_file, src_line) AS level
FROM listen_log
WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
GROUP BY 1
