-- Song staging: every record, coordinates and duration rounded half away from zero.
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id,
  CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
  CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
  artist_location, artist_name, song_id, title,
  CAST(round(duration) AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
FROM song_records
