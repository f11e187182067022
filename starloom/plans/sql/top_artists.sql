-- Plays per (artist id, name) of the warehouse fact joined to distinct artist rows.
WITH fact AS (
  SELECT s.artist_id FROM listen_log e JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
  WHERE e.page = 'NextSong'
), artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location,
    CAST(round(artist_latitude) AS DECIMAL(18,0)) AS lat, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS lon
  FROM song_records
)
SELECT f.artist_id, a.name, count(*) AS plays FROM fact f JOIN artists a ON f.artist_id = a.artist_id
GROUP BY 1, 2 ORDER BY plays DESC, artist_id, name NULLS FIRST
