-- Five stations with the longest and five with the shortest mean trip duration.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
means AS (
  SELECT start_station AS station_id, avg(duration) AS mean_duration, count(*) AS trips
  FROM trips WHERE start_station IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY mean_duration DESC, station_id) AS rn, count(*) OVER () AS n FROM means)
SELECT 'top' AS side, CAST(rn AS INTEGER) AS rank, station_id, mean_duration, trips FROM ranked WHERE rn <= 5
UNION ALL
SELECT 'bottom', CAST(rn - greatest(n - 5, 0) AS INTEGER), station_id, mean_duration, trips FROM ranked WHERE rn > n - 5
