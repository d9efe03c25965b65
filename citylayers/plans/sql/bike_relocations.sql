WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE bike_id IS NOT NULL),
     p AS (SELECT *, lag(end_station) OVER w AS from_station, lag(end_time) OVER w AS parked_at
           FROM t WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id))
SELECT trip_id, bike_id, from_station, start_station AS to_station, parked_at, start_time AS taken_at
FROM p WHERE from_station <> start_station
