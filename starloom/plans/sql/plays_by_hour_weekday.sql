-- Plays and distinct listeners per weekday (Monday 0) and UTC hour.
SELECT CAST(isodow(epoch_ms(ts)) - 1 AS INTEGER) AS weekday, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
  count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2
