-- Song dimension: first record of each file, then the first record per song id.
WITH first_per_file AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1
)
SELECT song_id, title, artist_id, year, duration
FROM first_per_file
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
