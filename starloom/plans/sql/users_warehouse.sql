-- User dimension: distinct attributes at each user's latest event; ties keep every row.
WITH e AS (
  SELECT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN CAST(userId AS INTEGER) END AS user_id,
    firstName, lastName, gender, level, ts
  FROM listen_log
), v AS (SELECT * FROM e WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM v
QUALIFY ts = max(ts) OVER (PARTITION BY user_id)
