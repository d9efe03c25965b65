-- Tract populations (total, Black non-Hispanic, Hispanic), estimate and margin, with boundaries.
WITH f AS (
  SELECT DISTINCT ON (geoid, variable) * FROM census_facts
  WHERE year = 2021 AND survey = 'acs5' AND level = 'tract'),
w AS (
  SELECT geoid,
    max(estimate) FILTER (WHERE variable = 'B03002_001') AS tot_popE,
    max(moe) FILTER (WHERE variable = 'B03002_001') AS tot_popM,
    max(estimate) FILTER (WHERE variable = 'B03002_004') AS black_nhE,
    max(moe) FILTER (WHERE variable = 'B03002_004') AS black_nhM,
    max(estimate) FILTER (WHERE variable = 'B03002_012') AS hispanicE,
    max(moe) FILTER (WHERE variable = 'B03002_012') AS hispanicM
  FROM f GROUP BY geoid)
SELECT z.geoid, z.name, tot_popE, tot_popM, black_nhE, black_nhM, hispanicE, hispanicM, z.geom
FROM census_zones z LEFT JOIN w USING (geoid) WHERE z.level = 'tract'
