-- Busiest station of each go-live year; a year with a station lacking a total returns nothing.
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
ends AS (SELECT end_station AS station_id, count(*) AS ends FROM trips WHERE end_station IS NOT NULL GROUP BY 1),
starts AS (SELECT start_station AS station_id, count(*) AS starts FROM trips WHERE start_station IS NOT NULL GROUP BY 1),
thr AS (SELECT e.station_id, e.ends + s.starts AS total FROM ends e LEFT JOIN starts s USING (station_id)),
st AS (
  SELECT DISTINCT ON (station_id) station_id, trim(station_name) AS station_name,
         CAST(year(try_strptime(trim(go_live_date), '%m/%d/%Y')) AS INTEGER) AS go_live_year
  FROM bike_stations
  WHERE NOT (station_id IS NULL AND station_name IS NULL AND go_live_date IS NULL AND status IS NULL
             AND lon IS NULL AND lat IS NULL)),
j AS (
  SELECT st.*, thr.total,
         max(thr.total) OVER (PARTITION BY go_live_year) AS mx,
         count(thr.total) OVER (PARTITION BY go_live_year) AS n_total,
         count(*) OVER (PARTITION BY go_live_year) AS n_all
  FROM st LEFT JOIN thr USING (station_id)
  WHERE go_live_year IS NOT NULL)
SELECT go_live_year, station_id, station_name, total FROM j WHERE n_total = n_all AND total = mx
