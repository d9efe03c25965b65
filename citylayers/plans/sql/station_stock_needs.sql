WITH t AS (SELECT DISTINCT trip_id, start_station, start_time, end_station, end_time FROM bike_trips),
     e AS (SELECT start_station AS station_id, start_time AS moment, -1 AS bikes FROM t
           UNION ALL
           SELECT end_station, end_time, 1 FROM t WHERE end_station IS NOT NULL AND end_time IS NOT NULL),
     s AS (SELECT DISTINCT station_id, CAST(moment AT TIME ZONE 'UTC' AS DATE) AS day, moment,
                  sum(bikes) OVER (PARTITION BY station_id, CAST(moment AT TIME ZONE 'UTC' AS DATE) ORDER BY moment
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock
           FROM e)
SELECT station_id, day,
       CAST(greatest(-min(stock), 0) AS BIGINT) AS bikes_needed,
       CAST(greatest(-min(stock), 0) + greatest(max(stock), 0) AS BIGINT) AS docks_needed
FROM s GROUP BY station_id, day
