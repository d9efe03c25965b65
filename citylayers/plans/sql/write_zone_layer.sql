-- The census zone layer, unchanged.
SELECT geoid, level, name, geom FROM census_zones
