-- One row per distinct trip with the bike type trimmed and lower-cased.
SELECT trip_id, duration, start_time, end_time, start_station, end_station, bike_id, plan_duration,
       trip_route_category, passholder_type, lower(trim(bike_type)) AS bike_type, logged_at
FROM (SELECT DISTINCT ON (trip_id) * FROM bike_trips)
