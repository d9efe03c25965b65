-- Florida pedestrian victims per 1,000 transit commuters by county, 2022.
WITH p AS (SELECT DISTINCT ON (st_case, per_no) * FROM crash_persons WHERE per_typ = 5 AND statename = 'Florida'),
v AS (SELECT lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0') AS geoid,
             count(*) AS victims FROM p GROUP BY 1),
den AS (SELECT DISTINCT ON (geoid) geoid, estimate FROM census_facts
        WHERE level = 'county' AND year = 2022 AND survey = 'acs5' AND variable = 'B08301_010'
          AND starts_with(geoid, '12'))
SELECT den.geoid, den.estimate, v.victims, v.victims / nullif(den.estimate, 0) * 1000 AS rate
FROM den LEFT JOIN v USING (geoid)
