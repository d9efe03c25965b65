-- Violation numbers with more than one row.
WITH recent AS (SELECT * FROM code_violations WHERE violationdate >= TIMESTAMPTZ '2019-01-01 00:00:00+00')
SELECT violationnumber, count(*) AS rows FROM recent GROUP BY 1 HAVING count(*) > 1
