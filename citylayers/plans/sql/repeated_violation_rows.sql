-- Rows whose violation number repeats.
WITH recent AS (SELECT * FROM code_violations WHERE violationdate >= TIMESTAMPTZ '2019-01-01 00:00:00+00')
SELECT * FROM recent WHERE violationnumber IN
  (SELECT violationnumber FROM recent GROUP BY 1 HAVING count(*) > 1)
