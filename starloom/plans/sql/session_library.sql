-- (userId, sessionId, itemInSession) to artist, song and names; the last written row wins.
SELECT CAST(NULLIF(userId, '') AS INTEGER) AS userId, CAST(NULLIF(sessionId, '') AS INTEGER) AS sessionId,
  CAST(NULLIF(itemInSession, '') AS INTEGER) AS itemInSession,
  last(artist ORDER BY src_file, src_line) AS artist, last(song ORDER BY src_file, src_line) AS song,
  last(firstName ORDER BY src_file, src_line) AS firstName, last(lastName ORDER BY src_file, src_line) AS lastName
FROM event_csv WHERE artist <> '' GROUP BY 1, 2, 3
