-- Row count, geometry kinds, NULL shapes and coordinate system per table.
SELECT 'bike_trips' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS kinds, CAST(0 AS BIGINT) AS null_geoms, CAST(NULL AS VARCHAR) AS crs FROM bike_trips
UNION ALL
SELECT 'bike_stations' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS kinds, CAST(0 AS BIGINT) AS null_geoms, CAST(NULL AS VARCHAR) AS crs FROM bike_stations
UNION ALL
SELECT 'neighborhoods' AS table_name, count(*) AS row_count, list_sort(list_distinct(list(geom.kind))) AS kinds, count(*) FILTER (WHERE geom IS NULL) AS null_geoms, 'EPSG:2272' AS crs FROM neighborhoods
UNION ALL
SELECT 'census_zones' AS table_name, count(*) AS row_count, list_sort(list_distinct(list(geom.kind))) AS kinds, count(*) FILTER (WHERE geom IS NULL) AS null_geoms, 'EPSG:4269' AS crs FROM census_zones
UNION ALL
SELECT 'census_facts' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS kinds, CAST(0 AS BIGINT) AS null_geoms, CAST(NULL AS VARCHAR) AS crs FROM census_facts
UNION ALL
SELECT 'tax_lots' AS table_name, count(*) AS row_count, list_sort(list_distinct(list(geom.kind))) AS kinds, count(*) FILTER (WHERE geom IS NULL) AS null_geoms, 'EPSG:2272' AS crs FROM tax_lots
UNION ALL
SELECT 'parcels' AS table_name, count(*) AS row_count, list_sort(list_distinct(list(geom.kind))) AS kinds, count(*) FILTER (WHERE geom IS NULL) AS null_geoms, 'EPSG:2272' AS crs FROM parcels
UNION ALL
SELECT 'parks' AS table_name, count(*) AS row_count, list_sort(list_distinct(list(geom.kind))) AS kinds, count(*) FILTER (WHERE geom IS NULL) AS null_geoms, 'EPSG:2272' AS crs FROM parks
UNION ALL
SELECT 'flood_zones' AS table_name, count(*) AS row_count, list_sort(list_distinct(list(geom.kind))) AS kinds, count(*) FILTER (WHERE geom IS NULL) AS null_geoms, 'EPSG:4326' AS crs FROM flood_zones
UNION ALL
SELECT 'crime_incidents' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS kinds, CAST(0 AS BIGINT) AS null_geoms, CAST(NULL AS VARCHAR) AS crs FROM crime_incidents
UNION ALL
SELECT 'code_violations' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS kinds, CAST(0 AS BIGINT) AS null_geoms, CAST(NULL AS VARCHAR) AS crs FROM code_violations
UNION ALL
SELECT 'crash_persons' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS kinds, CAST(0 AS BIGINT) AS null_geoms, CAST(NULL AS VARCHAR) AS crs FROM crash_persons
