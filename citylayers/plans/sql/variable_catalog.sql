-- Variables per year, survey and level with zone and estimate counts.
WITH f AS (SELECT DISTINCT ON (year, survey, geoid, variable) * FROM census_facts)
SELECT year, survey, level, variable, count(DISTINCT geoid) AS zones, count(estimate) AS estimates
FROM f GROUP BY 1, 2, 3, 4
