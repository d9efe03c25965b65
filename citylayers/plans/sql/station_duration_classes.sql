-- Every listed station classed by the mean duration of trips starting there.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
means AS (SELECT start_station AS station_id, avg(duration) AS mean_duration FROM trips GROUP BY 1),
s AS (SELECT DISTINCT ON (station_id) * FROM bike_stations WHERE station_id IS NOT NULL)
SELECT s.station_id, s.station_name, m.mean_duration,
       CASE WHEN m.mean_duration IS NULL THEN NULL
            WHEN m.mean_duration <= 20 THEN 'short'
            WHEN m.mean_duration <= 30 THEN 'medium'
            ELSE 'long' END AS duration_class,
       CASE WHEN s.lon IS NOT NULL AND s.lat IS NOT NULL THEN {'kind': 'point', 'xmin': s.lon, 'ymin': s.lat, 'xmax': s.lon, 'ymax': s.lat, 'parts': [[[{'x': s.lon, 'y': s.lat}]]]} END AS geom
FROM s LEFT JOIN means m USING (station_id)
