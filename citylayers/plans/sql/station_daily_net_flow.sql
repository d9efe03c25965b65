-- Departures, arrivals and net inflow per station and UTC day.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
ev AS (
  SELECT start_station AS station_id, CAST(timezone('UTC', start_time) AS DATE) AS day, 1 AS d, 0 AS a
  FROM trips WHERE start_station IS NOT NULL
  UNION ALL
  SELECT end_station, CAST(timezone('UTC', end_time) AS DATE), 0, 1
  FROM trips WHERE end_station IS NOT NULL AND end_time IS NOT NULL)
SELECT station_id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM ev GROUP BY 1, 2
