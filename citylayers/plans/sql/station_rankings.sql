-- Top and bottom ten stations by trips started and by trips ended.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
counts AS (
  SELECT 'starts' AS measure, start_station AS station_id, count(*) AS trips FROM trips
  WHERE start_station IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'ends', end_station, count(*) FROM trips WHERE end_station IS NOT NULL GROUP BY 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY trips DESC, station_id) AS rn,
         count(*) OVER (PARTITION BY measure) AS n
  FROM counts)
SELECT measure, 'top' AS side, CAST(rn AS INTEGER) AS rank, station_id, trips FROM ranked WHERE rn <= 10
UNION ALL
SELECT measure, 'bottom', CAST(rn - greatest(n - 10, 0) AS INTEGER), station_id, trips FROM ranked WHERE rn > n - 10
