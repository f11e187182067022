-- Listeners of the title with the most distinct user ids (ties: smallest title), by user id.
WITH x AS (SELECT * FROM event_csv WHERE artist <> ''),
t AS (SELECT song FROM x GROUP BY song ORDER BY count(DISTINCT userId) DESC, song LIMIT 1)
SELECT CAST(NULLIF(userId, '') AS INTEGER) AS userId,
  last(firstName ORDER BY src_file, src_line) AS firstName, last(lastName ORDER BY src_file, src_line) AS lastName
FROM x WHERE song = (SELECT song FROM t) GROUP BY 1 ORDER BY 1
