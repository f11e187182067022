-- Row counts of the extract and the three lookup tables.
SELECT 'extract' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_csv WHERE artist <> ''
) t0
UNION ALL
SELECT 'user_library' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT CAST(NULLIF(sessionId, '') AS INTEGER) AS sessionId, CAST(NULLIF(itemInSession, '') AS INTEGER) AS itemInSession,
  last(artist ORDER BY src_file, src_line) AS artist, last(song ORDER BY src_file, src_line) AS song,
  last(CAST(NULLIF(length, '') AS DOUBLE) ORDER BY src_file, src_line) AS length
FROM event_csv WHERE artist <> '' GROUP BY 1, 2
) t1
UNION ALL
SELECT 'session_library' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT CAST(NULLIF(userId, '') AS INTEGER) AS userId, CAST(NULLIF(sessionId, '') AS INTEGER) AS sessionId,
  CAST(NULLIF(itemInSession, '') AS INTEGER) AS itemInSession,
  last(artist ORDER BY src_file, src_line) AS artist, last(song ORDER BY src_file, src_line) AS song,
  last(firstName ORDER BY src_file, src_line) AS firstName, last(lastName ORDER BY src_file, src_line) AS lastName
FROM event_csv WHERE artist <> '' GROUP BY 1, 2, 3
) t2
UNION ALL
SELECT 'user_history' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT song, CAST(NULLIF(userId, '') AS INTEGER) AS userId,
  last(firstName ORDER BY src_file, src_line) AS firstName, last(lastName ORDER BY src_file, src_line) AS lastName
FROM event_csv WHERE artist <> '' GROUP BY 1, 2
) t3
