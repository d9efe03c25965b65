-- Ten most frequent titles over the earliest row of each violation number.
WITH recent AS (SELECT * FROM code_violations WHERE violationdate >= TIMESTAMPTZ '2019-01-01 00:00:00+00'),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY violationnumber
      ORDER BY violationdate, violationcodetitle NULLS LAST) AS rn FROM recent) WHERE rn = 1),
c AS (SELECT violationcodetitle, count(*) AS violations FROM kept GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY violations DESC, violationcodetitle NULLS LAST) AS INTEGER) AS rank,
       violationcodetitle, violations
FROM c ORDER BY violations DESC, violationcodetitle NULLS LAST LIMIT 10
