-- Stored arrivals per month: the whole cleaned fact, each month once.
SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
  count(*) AS arrivals, count(depdate) AS with_departure,
  min(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER)) AS first_arrival,
  max(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER)) AS last_arrival
FROM arrivals GROUP BY 1, 2
