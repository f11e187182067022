-- Arrivals per month and airline, with the share that has a recorded departure.
SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
  airline AS incoming_airline, count(*) AS arrivals, count(depdate) AS with_departure,
  CAST(floor(count(depdate) * 10000.0 / count(*) + 0.5) / 100 AS DECIMAL(5,2)) AS percent_departed
FROM arrivals GROUP BY 1, 2, 3
