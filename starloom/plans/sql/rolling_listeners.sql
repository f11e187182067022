-- Distinct listeners of the 1, 7 and 28 days that end with each date.
WITH d AS (
  SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS d, userId FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(d) FROM d), (SELECT max(d) FROM d), INTERVAL 1 DAY)) AS DATE) AS play_date
), n AS (
  SELECT play_date,
    count(DISTINCT CASE WHEN d = play_date THEN userId END) AS listeners_1d,
    count(DISTINCT CASE WHEN d > play_date - 7 THEN userId END) AS listeners_7d,
    count(DISTINCT userId) AS listeners_28d
  FROM days LEFT JOIN d ON d BETWEEN play_date - 27 AND play_date
  GROUP BY 1
)
SELECT *, CAST(floor(CAST(listeners_1d * 20000 + listeners_28d AS HUGEINT) // nullif(listeners_28d * 2, 0)) / 100 AS DECIMAL(5,2)) AS percent_daily FROM n
