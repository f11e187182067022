-- Song dimension as distinct staged rows with whole-second durations.
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
  CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_records
