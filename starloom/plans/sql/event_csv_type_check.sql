-- Per numeric event CSV column: non-empty values and values that would not convert.
SELECT 'itemInSession' AS column_name, 'int' AS target_type,
  count(*) FILTER (WHERE itemInSession <> '') AS non_empty,
  count(*) FILTER (WHERE itemInSession <> '' AND NOT (regexp_full_match(itemInSession, '[+-]?[0-9]+') AND TRY_CAST(NULLIF(itemInSession, '') AS INTEGER) IS NOT NULL)) AS bad_values
FROM event_csv
UNION ALL
SELECT 'length' AS column_name, 'double' AS target_type,
  count(*) FILTER (WHERE length <> '') AS non_empty,
  count(*) FILTER (WHERE length <> '' AND NOT (regexp_full_match(length, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS bad_values
FROM event_csv
UNION ALL
SELECT 'registration' AS column_name, 'double' AS target_type,
  count(*) FILTER (WHERE registration <> '') AS non_empty,
  count(*) FILTER (WHERE registration <> '' AND NOT (regexp_full_match(registration, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS bad_values
FROM event_csv
UNION ALL
SELECT 'sessionId' AS column_name, 'int' AS target_type,
  count(*) FILTER (WHERE sessionId <> '') AS non_empty,
  count(*) FILTER (WHERE sessionId <> '' AND NOT (regexp_full_match(sessionId, '[+-]?[0-9]+') AND TRY_CAST(NULLIF(sessionId, '') AS INTEGER) IS NOT NULL)) AS bad_values
FROM event_csv
UNION ALL
SELECT 'status' AS column_name, 'int' AS target_type,
  count(*) FILTER (WHERE status <> '') AS non_empty,
  count(*) FILTER (WHERE status <> '' AND NOT (regexp_full_match(status, '[+-]?[0-9]+') AND TRY_CAST(status AS INTEGER) IS NOT NULL)) AS bad_values
FROM event_csv
UNION ALL
SELECT 'ts' AS column_name, 'bigint' AS target_type,
  count(*) FILTER (WHERE ts <> '') AS non_empty,
  count(*) FILTER (WHERE ts <> '' AND NOT (regexp_full_match(ts, '[+-]?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL)) AS bad_values
FROM event_csv
UNION ALL
SELECT 'userId' AS column_name, 'int' AS target_type,
  count(*) FILTER (WHERE userId <> '') AS non_empty,
  count(*) FILTER (WHERE userId <> '' AND NOT (regexp_full_match(userId, '[+-]?[0-9]+') AND TRY_CAST(NULLIF(userId, '') AS INTEGER) IS NOT NULL)) AS bad_values
FROM event_csv
