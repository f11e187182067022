-- Hourly user dimension: distinct attributes on plays, null user ids kept.
SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN CAST(userId AS INTEGER) END AS userid,
  firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong'
