-- The largest (user, session) of the extract, in item order; the last written row wins.
WITH x AS (SELECT * FROM event_csv WHERE artist <> ''),
k AS (
  SELECT CAST(NULLIF(userId, '') AS INTEGER) AS u, CAST(NULLIF(sessionId, '') AS INTEGER) AS s FROM x
  GROUP BY 1, 2 ORDER BY count(*) DESC, u, s LIMIT 1
)
SELECT CAST(NULLIF(itemInSession, '') AS INTEGER) AS itemInSession,
  last(artist ORDER BY src_file, src_line) AS artist, last(song ORDER BY src_file, src_line) AS song,
  last(firstName ORDER BY src_file, src_line) AS firstName, last(lastName ORDER BY src_file, src_line) AS lastName
FROM x JOIN k ON CAST(NULLIF(x.userId, '') AS INTEGER) = k.u AND CAST(NULLIF(x.sessionId, '') AS INTEGER) = k.s
GROUP BY 1 ORDER BY 1
