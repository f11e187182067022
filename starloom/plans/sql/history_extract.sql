-- Event CSV rows naming an artist, eleven columns by file position, as text.
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_csv WHERE artist <> ''
