-- Share of each starting week's listeners who play songs in later weeks.
WITH w AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''
), c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users,
  count(*) AS active_users,
  CAST(floor(count(*) * 10000.0 / cohort_users + 0.5) / 100 AS DECIMAL(5,2)) AS percent_active
FROM w JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
