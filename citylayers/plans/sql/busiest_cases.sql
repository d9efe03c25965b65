-- The six cases with the most violation rows.
WITH recent AS (SELECT * FROM code_violations WHERE violationdate >= TIMESTAMPTZ '2019-01-01 00:00:00+00'),
c AS (SELECT casenumber, count(*) AS rows FROM recent GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, casenumber) AS INTEGER) AS rank, casenumber, rows
FROM c ORDER BY rows DESC, casenumber LIMIT 6
