-- Played (song, artist) pairs that no song record matches exactly.
SELECT song, artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM listen_log p
WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist)
GROUP BY 1, 2 ORDER BY plays DESC, song, artist
