-- Violations on or after 2019-01-01 UTC.
WITH recent AS (SELECT * FROM code_violations WHERE violationdate >= TIMESTAMPTZ '2019-01-01 00:00:00+00')
SELECT * FROM recent
