-- Plays of the upsert fact per subscription level.
SELECT level, count(*) AS plays FROM listen_log
WHERE page = 'NextSong' AND ts IS NOT NULL AND regexp_full_match(userId, '[0-9]+')
GROUP BY level ORDER BY plays DESC, level NULLS FIRST
