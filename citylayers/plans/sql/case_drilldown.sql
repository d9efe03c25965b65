-- Rows of the case with the most rows.
WITH recent AS (SELECT * FROM code_violations WHERE violationdate >= TIMESTAMPTZ '2019-01-01 00:00:00+00'),
top AS (SELECT casenumber FROM recent GROUP BY 1 ORDER BY count(*) DESC, casenumber LIMIT 1)
SELECT casenumber, casetype, violationnumber, violationcode FROM recent WHERE casenumber = (SELECT casenumber FROM top)
