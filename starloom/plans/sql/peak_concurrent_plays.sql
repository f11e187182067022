-- Most songs playing at one moment of each UTC date: the number is counted anew at every start and every midnight.
WITH plays AS (
  SELECT DISTINCT ON (artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
      page, registration, sessionId, song, status, ts, userAgent, userId)
    epoch_ms(ts) AS a, epoch_ms(ts + CAST(round(length) AS BIGINT) * 1000) AS b
  FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND round(length) > 0
), days AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MILLISECOND, INTERVAL 1 DAY)) AS DATE) AS play_date FROM plays
), counts AS (
  SELECT play_date, count(*) AS plays FROM days GROUP BY play_date
), moments AS (
  SELECT DISTINCT a AS m FROM plays UNION SELECT CAST(play_date AS TIMESTAMP) FROM counts
), levels AS (
  SELECT m, count(*) AS n FROM moments JOIN plays ON a <= m AND m < b GROUP BY m
)
SELECT play_date, max(n) AS peak_plays, arg_min(m, (-n, m)) AS peak_time, any_value(plays) AS plays
FROM levels JOIN counts ON play_date = CAST(m AS DATE) GROUP BY play_date
