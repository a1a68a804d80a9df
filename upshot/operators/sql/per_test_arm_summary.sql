WITH @CLEAN@,
g(grp) AS (VALUES ('overall'), ('treated'), ('control')),
rows AS (
  SELECT 'overall' AS grp, test_id, treatment, visit, conversion FROM clean
  UNION ALL SELECT 'treated', test_id, treatment, visit, conversion FROM clean WHERE treatment = 1
  UNION ALL SELECT 'control', test_id, treatment, visit, conversion FROM clean WHERE treatment = 0)
SELECT t.test_id, g.grp AS "group", CAST(count(r.grp) AS BIGINT) AS n,
       avg(r.treatment) AS treatment_rate, avg(r.visit) AS visit_rate, avg(r.conversion) AS conversion_rate
FROM tests t CROSS JOIN g LEFT JOIN rows r ON r.grp = g.grp AND r.test_id = t.test_id
GROUP BY t.test_id, g.grp
