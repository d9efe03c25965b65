-- Census facts of Pennsylvania (state code 42).
SELECT * FROM census_facts WHERE starts_with(geoid, '42')
