-- County facts of Florida for two variables (a trailing E is dropped), 2022.
SELECT DISTINCT ON (geoid, variable) geoid, name, variable, estimate, moe
FROM census_facts
WHERE level = 'county' AND year = 2022 AND survey = 'acs5' AND starts_with(geoid, '12')
  AND variable IN (regexp_replace('B01003_001', 'E$', ''), regexp_replace('B08301_010E', 'E$', ''))
