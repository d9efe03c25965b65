-- Expected departures per station for each hour of the week after the feed
-- ends: the mean count of the same hour of the week over the whole history,
-- hours without departures counting as 0.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
dep AS (
  SELECT start_station AS station_id, CAST(floor(epoch(start_time) / 3600) AS BIGINT) AS hour, count(*) AS n
  FROM trips WHERE start_station IS NOT NULL GROUP BY 1, 2),
span AS (SELECT min(hour) AS h0, max(hour) AS h1 FROM dep),
slots AS (SELECT station_id, hour % 168 AS slot, sum(n) AS n FROM dep GROUP BY 1, 2),
target AS (
  SELECT s.station_id, unnest(range(span.h1 + 1, span.h1 + 169)) AS hour
  FROM (SELECT DISTINCT station_id FROM dep) s, span)
SELECT t.station_id, make_timestamp(t.hour * 3600 * 1000000) AS hour_start,
       coalesce(sl.n / (floor((span.h1 - sl.slot) / 168) - floor((span.h0 - 1 - sl.slot) / 168)), 0.0)
         AS expected_departures
FROM target t CROSS JOIN span
LEFT JOIN slots sl ON sl.station_id = t.station_id AND sl.slot = t.hour % 168
