-- Transit, renter and cycling shares per tract (NULL on a NULL or zero denominator).
WITH f AS (
  SELECT DISTINCT ON (geoid, variable) * FROM census_facts
  WHERE year = 2021 AND survey = 'acs5' AND level = 'tract'),
w AS (
  SELECT geoid,
    max(estimate) FILTER (WHERE variable = 'B03002_001') AS pop,
    max(estimate) FILTER (WHERE variable = 'B08301_010') AS transit,
    max(estimate) FILTER (WHERE variable = 'B25003_001') AS occupied,
    max(estimate) FILTER (WHERE variable = 'B25003_003') AS renters,
    max(estimate) FILTER (WHERE variable = 'B08301_001') AS commuters,
    max(estimate) FILTER (WHERE variable = 'B08301_018') AS bikers
  FROM f GROUP BY geoid)
SELECT z.geoid, z.name,
  transit / nullif(pop, 0) AS transit_prop,
  renters / nullif(occupied, 0) AS renter_prop,
  bikers / nullif(commuters, 0) AS bike_prop,
  z.geom
FROM census_zones z LEFT JOIN w USING (geoid) WHERE z.level = 'tract'
