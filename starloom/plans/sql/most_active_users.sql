-- The five users with the most plays in the upsert fact, ties by user id.
WITH plays AS (
  SELECT * FROM listen_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
), users AS (
  SELECT CAST(userId AS INTEGER) AS user_id,
    first(firstName ORDER BY src_file, src_line) AS first_name,
    first(lastName ORDER BY src_file, src_line) AS last_name
  FROM plays GROUP BY 1
), counts AS (
  SELECT CAST(userId AS INTEGER) AS user_id, count(*) AS plays FROM plays WHERE ts IS NOT NULL GROUP BY 1
)
SELECT c.user_id, u.first_name, u.last_name, c.plays
FROM counts c JOIN users u USING (user_id)
ORDER BY c.plays DESC, c.user_id LIMIT 5
