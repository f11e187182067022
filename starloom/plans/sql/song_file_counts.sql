-- Records per song file, flagging files with more than one record.
SELECT src_file, count(*) AS records, count(*) > 1 AS multi FROM song_records GROUP BY src_file
