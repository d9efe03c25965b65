-- Exact median duration by normalised bike type and pass type.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips)
SELECT lower(trim(bike_type)) AS bike_type, passholder_type, count(*) AS trips,
       CAST(median(duration) AS DOUBLE) AS median_duration
FROM trips GROUP BY 1, 2
