-- Plays of the upsert fact per UTC calendar day.
SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, count(*) AS plays FROM listen_log
WHERE page = 'NextSong' AND ts IS NOT NULL AND regexp_full_match(userId, '[0-9]+')
GROUP BY 1 ORDER BY plays DESC, play_date
