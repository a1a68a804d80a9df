WITH @CLEAN@,
g(grp) AS (VALUES ('overall'), ('treated'), ('control')),
rows AS (
  SELECT 'overall' AS grp, treatment, visit, conversion FROM clean
  UNION ALL SELECT 'treated', treatment, visit, conversion FROM clean WHERE treatment = 1
  UNION ALL SELECT 'control', treatment, visit, conversion FROM clean WHERE treatment = 0)
SELECT g.grp AS "group", CAST(count(r.grp) AS BIGINT) AS n,
       avg(r.treatment) AS treatment_rate, avg(r.visit) AS visit_rate, avg(r.conversion) AS conversion_rate
FROM g LEFT JOIN rows r ON r.grp = g.grp
GROUP BY g.grp
