WITH @CLEAN@,
m AS (SELECT test_id, 'f0' AS feature, avg(f0) FILTER (WHERE treatment = 1) AS mt, avg(f0) FILTER (WHERE treatment = 0) AS mc, var_samp(f0) FILTER (WHERE treatment = 1) AS vt, var_samp(f0) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f1' AS feature, avg(f1) FILTER (WHERE treatment = 1) AS mt, avg(f1) FILTER (WHERE treatment = 0) AS mc, var_samp(f1) FILTER (WHERE treatment = 1) AS vt, var_samp(f1) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f2' AS feature, avg(f2) FILTER (WHERE treatment = 1) AS mt, avg(f2) FILTER (WHERE treatment = 0) AS mc, var_samp(f2) FILTER (WHERE treatment = 1) AS vt, var_samp(f2) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f3' AS feature, avg(f3) FILTER (WHERE treatment = 1) AS mt, avg(f3) FILTER (WHERE treatment = 0) AS mc, var_samp(f3) FILTER (WHERE treatment = 1) AS vt, var_samp(f3) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f4' AS feature, avg(f4) FILTER (WHERE treatment = 1) AS mt, avg(f4) FILTER (WHERE treatment = 0) AS mc, var_samp(f4) FILTER (WHERE treatment = 1) AS vt, var_samp(f4) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f5' AS feature, avg(f5) FILTER (WHERE treatment = 1) AS mt, avg(f5) FILTER (WHERE treatment = 0) AS mc, var_samp(f5) FILTER (WHERE treatment = 1) AS vt, var_samp(f5) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f6' AS feature, avg(f6) FILTER (WHERE treatment = 1) AS mt, avg(f6) FILTER (WHERE treatment = 0) AS mc, var_samp(f6) FILTER (WHERE treatment = 1) AS vt, var_samp(f6) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f7' AS feature, avg(f7) FILTER (WHERE treatment = 1) AS mt, avg(f7) FILTER (WHERE treatment = 0) AS mc, var_samp(f7) FILTER (WHERE treatment = 1) AS vt, var_samp(f7) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f8' AS feature, avg(f8) FILTER (WHERE treatment = 1) AS mt, avg(f8) FILTER (WHERE treatment = 0) AS mc, var_samp(f8) FILTER (WHERE treatment = 1) AS vt, var_samp(f8) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f9' AS feature, avg(f9) FILTER (WHERE treatment = 1) AS mt, avg(f9) FILTER (WHERE treatment = 0) AS mc, var_samp(f9) FILTER (WHERE treatment = 1) AS vt, var_samp(f9) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f10' AS feature, avg(f10) FILTER (WHERE treatment = 1) AS mt, avg(f10) FILTER (WHERE treatment = 0) AS mc, var_samp(f10) FILTER (WHERE treatment = 1) AS vt, var_samp(f10) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id
UNION ALL SELECT test_id, 'f11' AS feature, avg(f11) FILTER (WHERE treatment = 1) AS mt, avg(f11) FILTER (WHERE treatment = 0) AS mc, var_samp(f11) FILTER (WHERE treatment = 1) AS vt, var_samp(f11) FILTER (WHERE treatment = 0) AS vc, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0 FROM clean GROUP BY test_id)
SELECT test_id, CAST(n1 AS BIGINT) AS n_treated, CAST(n0 AS BIGINT) AS n_control, feature, mt AS mean_treated, mc AS mean_control,
       CASE WHEN sqrt((vt + vc) / 2) > 0 THEN (mt - mc) / sqrt((vt + vc) / 2) END AS smd,
       abs(CASE WHEN sqrt((vt + vc) / 2) > 0 THEN (mt - mc) / sqrt((vt + vc) / 2) END) > 0.1 AS imbalanced
FROM m
