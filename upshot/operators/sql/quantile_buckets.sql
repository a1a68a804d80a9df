WITH @CLEAN@,
long AS (SELECT unit_id, treatment, visit, conversion, 'f0' AS feature, f0 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f1' AS feature, f1 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f2' AS feature, f2 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f3' AS feature, f3 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f4' AS feature, f4 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f5' AS feature, f5 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f6' AS feature, f6 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f7' AS feature, f7 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f8' AS feature, f8 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f9' AS feature, f9 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f10' AS feature, f10 AS value FROM clean
UNION ALL SELECT unit_id, treatment, visit, conversion, 'f11' AS feature, f11 AS value FROM clean),
r AS (SELECT unit_id, feature, treatment, visit, conversion,
             row_number() OVER (PARTITION BY feature ORDER BY value, unit_id) AS rk,
             count(*) OVER (PARTITION BY feature) AS n FROM long),
b AS (SELECT *, CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4e0 * (rk - 1) / (n - 1))) END AS INTEGER) AS bucket FROM r)
SELECT unit_id, feature, bucket FROM b
