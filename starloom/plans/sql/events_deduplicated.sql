-- One row per distinct event of the 18 event fields, kept at its first arrival.
SELECT src_file, src_line, artist, auth, firstName, gender, itemInSession, lastName, length, level,
  location, method, page, registration, sessionId, song, status, ts, userAgent, userId
FROM listen_log
QUALIFY row_number() OVER (
  PARTITION BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
    method, page, registration, sessionId, song, status, ts, userAgent, userId
  ORDER BY src_file, src_line) = 1
