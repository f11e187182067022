-- What each user did before their first cancellation, or before the last event of all users.
WITH events AS (
  SELECT DISTINCT ON (artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
      page, registration, sessionId, song, status, ts, userAgent, userId)
    CAST(userId AS BIGINT) AS user_id, *
  FROM listen_log WHERE userId <> '' AND ts IS NOT NULL
  ORDER BY src_file, src_line
), ends AS (
  SELECT user_id, count(*) FILTER (page = 'Cancellation Confirmation') > 0 AS cancelled,
    coalesce(min(ts) FILTER (page = 'Cancellation Confirmation'), (SELECT max(ts) FROM events)) AS end_ts
  FROM events GROUP BY user_id
)
SELECT n.user_id, any_value(n.cancelled) AS cancelled, epoch_ms(any_value(n.end_ts)) AS end_time,
  arg_max(e.level, (e.ts, e.src_file, e.src_line)) AS level,
  count(DISTINCT CAST(epoch_ms(e.ts) AS DATE)) AS active_days,
  count(DISTINCT e.sessionId) AS sessions,
  count(*) FILTER (e.page = 'NextSong') AS plays,
  count(*) FILTER (e.page = 'NextSong' AND n.end_ts - e.ts < 604800000) AS recent_plays,
  count(DISTINCT e.artist) FILTER (e.page = 'NextSong') AS artists,
  count(*) FILTER (e.page = 'Thumbs Up') AS thumbs_up,
  count(*) FILTER (e.page = 'Thumbs Down') AS thumbs_down
FROM ends n LEFT JOIN events e ON e.user_id = n.user_id AND e.ts < n.end_ts
GROUP BY n.user_id
