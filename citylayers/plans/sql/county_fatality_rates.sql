-- Deaths per 1,000 residents per county; deaths counted in the 48 contiguous states only.
WITH p AS (
  SELECT DISTINCT ON (st_case, per_no) * FROM crash_persons
  WHERE inj_sev = 4 AND statename NOT IN ('Alaska', 'Hawaii', 'District of Columbia')
    AND statename IN ('Alabama', 'Arizona', 'Arkansas', 'California', 'Colorado', 'Connecticut',
      'Delaware', 'Florida', 'Georgia', 'Idaho', 'Illinois', 'Indiana', 'Iowa', 'Kansas', 'Kentucky',
      'Louisiana', 'Maine', 'Maryland', 'Massachusetts', 'Michigan', 'Minnesota', 'Mississippi',
      'Missouri', 'Montana', 'Nebraska', 'Nevada', 'New Hampshire', 'New Jersey', 'New Mexico',
      'New York', 'North Carolina', 'North Dakota', 'Ohio', 'Oklahoma', 'Oregon', 'Pennsylvania',
      'Rhode Island', 'South Carolina', 'South Dakota', 'Tennessee', 'Texas', 'Utah', 'Vermont',
      'Virginia', 'Washington', 'West Virginia', 'Wisconsin', 'Wyoming')),
d AS (SELECT lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0') AS geoid,
             count(*) AS deaths FROM p GROUP BY 1),
pop AS (SELECT DISTINCT ON (geoid) geoid, estimate FROM census_facts
        WHERE level = 'county' AND year = 2022 AND survey = 'acs5' AND variable = 'B01003_001')
SELECT pop.geoid, pop.estimate, d.deaths, d.deaths / nullif(pop.estimate, 0) * 1000 AS rate
FROM pop LEFT JOIN d USING (geoid)
