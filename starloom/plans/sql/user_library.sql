-- (sessionId, itemInSession) to artist, song and length; the last written row wins.
SELECT CAST(NULLIF(sessionId, '') AS INTEGER) AS sessionId, CAST(NULLIF(itemInSession, '') AS INTEGER) AS itemInSession,
  last(artist ORDER BY src_file, src_line) AS artist, last(song ORDER BY src_file, src_line) AS song,
  last(CAST(NULLIF(length, '') AS DOUBLE) ORDER BY src_file, src_line) AS length
FROM event_csv WHERE artist <> '' GROUP BY 1, 2
