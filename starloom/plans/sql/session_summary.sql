-- One row per session: owner, first and last time, events, plays and distinct songs.
SELECT CAST(sessionId AS BIGINT) AS sessionId, min(userId) AS user_id,
  epoch_ms(min(ts)) AS first_time, epoch_ms(max(ts)) AS last_time,
  (max(ts) - min(ts)) / 1000.0 AS duration_seconds, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
    THEN (song, artist) END) AS distinct_songs
FROM listen_log GROUP BY 1
