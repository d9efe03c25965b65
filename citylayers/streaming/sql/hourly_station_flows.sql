-- Departures and arrivals per station and UTC hour, without events logged
-- more than 24 hours after the end of their hour.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
ev AS (
  SELECT start_station AS station_id, date_trunc('hour', timezone('UTC', start_time)) AS hour_start,
         timezone('UTC', logged_at) AS logged, 1 AS d, 0 AS a
  FROM trips WHERE start_station IS NOT NULL
  UNION ALL
  SELECT end_station, date_trunc('hour', timezone('UTC', end_time)), timezone('UTC', logged_at), 0, 1
  FROM trips WHERE end_station IS NOT NULL AND end_time IS NOT NULL)
SELECT station_id, hour_start, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals
FROM ev
WHERE logged <= hour_start + INTERVAL 25 HOUR
GROUP BY 1, 2
