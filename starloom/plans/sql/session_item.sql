-- Artist, song and length at the session position written most often (ties: smallest).
WITH x AS (SELECT * FROM event_csv WHERE artist <> ''),
k AS (
  SELECT CAST(NULLIF(sessionId, '') AS INTEGER) AS s, CAST(NULLIF(itemInSession, '') AS INTEGER) AS i FROM x
  GROUP BY 1, 2 ORDER BY count(*) DESC, s, i LIMIT 1
)
SELECT last(artist ORDER BY src_file, src_line) AS artist, last(song ORDER BY src_file, src_line) AS song,
  last(CAST(NULLIF(length, '') AS DOUBLE) ORDER BY src_file, src_line) AS length
FROM x JOIN k ON CAST(NULLIF(x.sessionId, '') AS INTEGER) = k.s AND CAST(NULLIF(x.itemInSession, '') AS INTEGER) = k.i
