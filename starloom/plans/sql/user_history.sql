-- (song, userId) to the listener's names; repeat listens collapse, the last row wins.
SELECT song, CAST(NULLIF(userId, '') AS INTEGER) AS userId,
  last(firstName ORDER BY src_file, src_line) AS firstName, last(lastName ORDER BY src_file, src_line) AS lastName
FROM event_csv WHERE artist <> '' GROUP BY 1, 2
