-- Check report of one hourly run for the first day with a log file, over the appended facts.
WITH f AS (
  SELECT *, TRY_CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_day FROM listen_log
), p AS (
  SELECT * FROM f WHERE file_day = (SELECT min(file_day) FROM f) AND page = 'NextSong'
), s AS (
  SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS d, song_id FROM song_records
), facts AS (
  SELECT s.song_id FROM p LEFT JOIN s
    ON p.song = s.title AND p.artist = s.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = s.d
)
SELECT 'fact_not_empty' AS check_name, count(*) AS actual, '>' AS operation, CAST(0 AS BIGINT) AS expected, count(*) > 0 AS passed FROM facts
UNION ALL
SELECT 'no_null_songid', count_if(song_id IS NULL), '=', 0, count_if(song_id IS NULL) = 0 FROM facts
