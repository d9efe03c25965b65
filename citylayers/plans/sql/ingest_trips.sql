-- One row per valid trip with normalised bike type and UTC start date.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips)
SELECT trip_id, duration, start_time, end_time, start_station, end_station, bike_id, plan_duration,
       trip_route_category, passholder_type, lower(trim(bike_type)) AS bike_type, logged_at,
       CAST(timezone('UTC', start_time) AS DATE) AS start_date
FROM trips
WHERE duration > 0 AND end_time IS NOT NULL AND end_time >= start_time AND end_station IS NOT NULL
