-- Crash persons through a field map (upper-case names, all values kept).
SELECT st_case AS ST_CASE, per_no AS PER_NO, state AS STATE, statename AS STATENAME,
       county AS COUNTY, inj_sev AS INJ_SEV, per_typ AS PER_TYP, CAST(age AS SMALLINT) AS AGE
FROM crash_persons
