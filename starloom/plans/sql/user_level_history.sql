-- Subscription periods: one row per run of consecutive events at the same level.
WITH e AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, level, ts, src_file, src_line FROM listen_log
  WHERE userId <> '' AND ts IS NOT NULL
), f AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line) AS prev FROM e
), s AS (SELECT * FROM f WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, epoch_ms(ts) AS valid_from,
  epoch_ms(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line)) AS valid_to
FROM s
