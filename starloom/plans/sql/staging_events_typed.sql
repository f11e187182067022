-- Event staging: every log row typed, millisecond times, lengths rounded half away from zero.
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
  CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
  CAST(registration AS VARCHAR) AS registration, CAST(sessionId AS INTEGER) AS sessionId, song,
  CAST(status AS INTEGER) AS status, epoch_ms(ts) AS ts, userAgent,
  CASE WHEN regexp_full_match(userId, '[0-9]+') THEN CAST(userId AS INTEGER) END AS userId
FROM listen_log
