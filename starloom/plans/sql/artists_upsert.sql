-- Artist dimension: first record of each file, then the first record per artist id.
WITH first_per_file AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1
)
SELECT artist_id, artist_name AS name, artist_location AS location,
  CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS latitude,
  CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS longitude
FROM first_per_file
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) = 1
