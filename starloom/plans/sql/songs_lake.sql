-- Lake song table: every record with a song id, repeats kept.
SELECT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL
