-- Submitted upgrades and downgrades per day, by the level held before.
WITH events AS (
  SELECT * FROM listen_log
  QUALIFY row_number() OVER (
    PARTITION BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
      method, page, registration, sessionId, song, status, ts, userAgent, userId
    ORDER BY src_file, src_line) = 1
), ordered AS (
  SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, src_file, src_line) AS previous_level
  FROM events WHERE ts IS NOT NULL AND userId <> ''
)
SELECT CAST(epoch_ms(ts) AS DATE) AS change_date,
  CASE page WHEN 'Submit Upgrade' THEN 'upgrade' ELSE 'downgrade' END AS change,
  previous_level, count(*) AS changes, count(DISTINCT userId) AS users
FROM ordered WHERE page IN ('Submit Upgrade', 'Submit Downgrade') GROUP BY ALL
