-- Incidents with both coordinates in state-plane feet (Lambert conformal conic).
WITH k AS (
  SELECT 6378137.0 AS a, sqrt(2 * (1 / 298.257222101) - (1 / 298.257222101) ^ 2) AS e,
         radians(40 + 58 / 60) AS p1, radians(39 + 56 / 60) AS p2, radians(39 + 20 / 60) AS p0,
         radians(-77.75) AS l0, 1968500.0 AS fe, 1200.0 / 3937.0 AS ft),
k2 AS (
  SELECT *, cos(p1) / sqrt(1 - (e * sin(p1)) ^ 2) AS m1, cos(p2) / sqrt(1 - (e * sin(p2)) ^ 2) AS m2,
         tan(pi() / 4 - p1 / 2) / ((1 - e * sin(p1)) / (1 + e * sin(p1))) ^ (e / 2) AS t1,
         tan(pi() / 4 - p2 / 2) / ((1 - e * sin(p2)) / (1 + e * sin(p2))) ^ (e / 2) AS t2,
         tan(pi() / 4 - p0 / 2) / ((1 - e * sin(p0)) / (1 + e * sin(p0))) ^ (e / 2) AS t0
  FROM k),
k3 AS (SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM k2),
c AS (SELECT *, a * m1 / (n * t1 ^ n) / ft AS af, a * m1 / (n * t1 ^ n) / ft * t0 ^ n AS rho0 FROM k3)
SELECT i.incident_id, i.text_general_code, (c.af * (tan(pi() / 4 - radians(i.lat) / 2) / ((1 - c.e * sin(radians(i.lat))) / (1 + c.e * sin(radians(i.lat)))) ^ (c.e / 2)) ^ c.n) * sin((c.n * (radians(i.lng) - c.l0))) + c.fe AS x, c.rho0 - (c.af * (tan(pi() / 4 - radians(i.lat) / 2) / ((1 - c.e * sin(radians(i.lat))) / (1 + c.e * sin(radians(i.lat)))) ^ (c.e / 2)) ^ c.n) * cos((c.n * (radians(i.lng) - c.l0))) AS y
FROM crime_incidents i, c
WHERE i.lng IS NOT NULL AND i.lat IS NOT NULL
