-- Per UTC day: events, plays and distinct logged-in users.
SELECT CAST(epoch_ms(ts) AS DATE) AS activity_date, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users
FROM listen_log WHERE ts IS NOT NULL GROUP BY 1
