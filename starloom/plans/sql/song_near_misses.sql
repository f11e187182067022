-- For each played (song, artist) without an exact record, the records spelled most alike.
WITH names AS (
  SELECT song, artist, count(*) AS plays FROM listen_log p
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist)
  GROUP BY 1, 2
), texts AS (
  SELECT song AS text FROM names UNION SELECT artist FROM names UNION SELECT title FROM song_records UNION SELECT artist_name FROM song_records
), plain AS (
  SELECT text, ' ' || trim(regexp_replace(lower(text), ' +', ' ', 'g'), ' ') || ' ' AS t FROM texts WHERE text IS NOT NULL
), pieces AS (
  SELECT text, list_distinct([substr(t, i, 3) FOR i IN range(1, length(t) - 1)]) AS p FROM plain
), records AS (
  SELECT DISTINCT title, artist_name, a.p AS tp, b.p AS ap
  FROM song_records JOIN pieces a ON a.text = title JOIN pieces b ON b.text = artist_name
), pairs AS (
  SELECT song, artist, title, artist_name, plays,
    least(len(list_intersect(a.p, tp)) / greatest(len(list_distinct(list_concat(a.p, tp))), 1),
          len(list_intersect(b.p, ap)) / greatest(len(list_distinct(list_concat(b.p, ap))), 1)) AS likeness
  FROM names JOIN pieces a ON a.text = song JOIN pieces b ON b.text = artist CROSS JOIN records
)
SELECT song, artist, title, artist_name, likeness, plays FROM pairs
WHERE likeness >= 0.5
QUALIFY rank() OVER (PARTITION BY song, artist ORDER BY likeness DESC) = 1
