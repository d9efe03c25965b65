-- Trips ended plus trips started per station, arrival first.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
ends AS (SELECT end_station AS station_id, count(*) AS ends FROM trips WHERE end_station IS NOT NULL GROUP BY 1),
starts AS (SELECT start_station AS station_id, count(*) AS starts FROM trips WHERE start_station IS NOT NULL GROUP BY 1)
SELECT e.station_id, e.ends, s.starts, e.ends + s.starts AS total
FROM ends e LEFT JOIN starts s USING (station_id)
