-- Listed stations with distinct trips started and ended, and their points.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
starts AS (SELECT start_station AS station_id, count(*) AS starts FROM trips GROUP BY 1),
ends AS (SELECT end_station AS station_id, count(*) AS ends FROM trips GROUP BY 1),
s AS (SELECT DISTINCT ON (station_id) * FROM bike_stations WHERE station_id IS NOT NULL)
SELECT s.station_id, s.station_name, coalesce(a.starts, 0) AS starts, coalesce(b.ends, 0) AS ends, CASE WHEN s.lon IS NOT NULL AND s.lat IS NOT NULL THEN {'kind': 'point', 'xmin': s.lon, 'ymin': s.lat, 'xmax': s.lon, 'ymax': s.lat, 'parts': [[[{'x': s.lon, 'y': s.lat}]]]} END AS geom
FROM s LEFT JOIN starts a USING (station_id) LEFT JOIN ends b USING (station_id)
