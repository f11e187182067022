-- The three most played (song, artist) pairs of each UTC day.
WITH c AS (
  SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, song, artist, count(*) AS plays FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song, artist) AS INTEGER) AS rank FROM c
)
SELECT play_date, rank, song, artist, plays FROM r WHERE rank <= 3
