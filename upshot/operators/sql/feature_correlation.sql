WITH @CLEAN@,
pairs AS (SELECT 'f0' AS feature_a, 'f1' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f1) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f1) / (stddev_samp(f0) * stddev_samp(f1)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f2' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f2) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f2) / (stddev_samp(f0) * stddev_samp(f2)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f3' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f3) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f3) / (stddev_samp(f0) * stddev_samp(f3)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f4' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f4) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f4) / (stddev_samp(f0) * stddev_samp(f4)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f5' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f5) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f5) / (stddev_samp(f0) * stddev_samp(f5)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f6' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f6) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f6) / (stddev_samp(f0) * stddev_samp(f6)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f7' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f7) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f7) / (stddev_samp(f0) * stddev_samp(f7)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f8' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f8) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f8) / (stddev_samp(f0) * stddev_samp(f8)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f9' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f9) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f9) / (stddev_samp(f0) * stddev_samp(f9)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f10) / (stddev_samp(f0) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f0' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f0) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f0, f11) / (stddev_samp(f0) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f2' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f2) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f2) / (stddev_samp(f1) * stddev_samp(f2)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f3' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f3) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f3) / (stddev_samp(f1) * stddev_samp(f3)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f4' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f4) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f4) / (stddev_samp(f1) * stddev_samp(f4)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f5' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f5) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f5) / (stddev_samp(f1) * stddev_samp(f5)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f6' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f6) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f6) / (stddev_samp(f1) * stddev_samp(f6)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f7' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f7) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f7) / (stddev_samp(f1) * stddev_samp(f7)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f8' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f8) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f8) / (stddev_samp(f1) * stddev_samp(f8)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f9' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f9) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f9) / (stddev_samp(f1) * stddev_samp(f9)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f10) / (stddev_samp(f1) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f1' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f1) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f1, f11) / (stddev_samp(f1) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f2' AS feature_a, 'f3' AS feature_b, CASE WHEN stddev_samp(f2) > 0 AND stddev_samp(f3) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f2, f3) / (stddev_samp(f2) * stddev_samp(f3)))) END AS r FROM clean
UNION ALL SELECT 'f2' AS feature_a, 'f4' AS feature_b, CASE WHEN stddev_samp(f2) > 0 AND stddev_samp(f4) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f2, f4) / (stddev_samp(f2) * stddev_samp(f4)))) END AS r FROM clean
UNION ALL SELECT 'f2' AS feature_a, 'f5' AS feature_b, CASE WHEN stddev_samp(f2) > 0 AND stddev_samp(f5) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f2, f5) / (stddev_samp(f2) * stddev_samp(f5)))) END AS r FROM clean
UNION ALL SELECT 'f2' AS feature_a, 'f6' AS feature_b, CASE WHEN stddev_samp(f2) > 0 AND stddev_samp(f6) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f2, f6) / (stddev_samp(f2) * stddev_samp(f6)))) END AS r FROM clean
UNION ALL SELECT 'f2' AS feature_a, 'f7' AS feature_b, CASE WHEN stddev_samp(f2) > 0 AND stddev_samp(f7) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f2, f7) / (stddev_samp(f2) * stddev_samp(f7)))) END AS r FROM clean
UNION ALL SELECT 'f2' AS feature_a, 'f8' AS feature_b, CASE WHEN stddev_samp(f2) > 0 AND stddev_samp(f8) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f2, f8) / (stddev_samp(f2) * stddev_samp(f8)))) END AS r FROM clean
UNION ALL SELECT 'f2' AS feature_a, 'f9' AS feature_b, CASE WHEN stddev_samp(f2) > 0 AND stddev_samp(f9) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f2, f9) / (stddev_samp(f2) * stddev_samp(f9)))) END AS r FROM clean
UNION ALL SELECT 'f2' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f2) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f2, f10) / (stddev_samp(f2) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f2' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f2) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f2, f11) / (stddev_samp(f2) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f3' AS feature_a, 'f4' AS feature_b, CASE WHEN stddev_samp(f3) > 0 AND stddev_samp(f4) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f3, f4) / (stddev_samp(f3) * stddev_samp(f4)))) END AS r FROM clean
UNION ALL SELECT 'f3' AS feature_a, 'f5' AS feature_b, CASE WHEN stddev_samp(f3) > 0 AND stddev_samp(f5) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f3, f5) / (stddev_samp(f3) * stddev_samp(f5)))) END AS r FROM clean
UNION ALL SELECT 'f3' AS feature_a, 'f6' AS feature_b, CASE WHEN stddev_samp(f3) > 0 AND stddev_samp(f6) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f3, f6) / (stddev_samp(f3) * stddev_samp(f6)))) END AS r FROM clean
UNION ALL SELECT 'f3' AS feature_a, 'f7' AS feature_b, CASE WHEN stddev_samp(f3) > 0 AND stddev_samp(f7) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f3, f7) / (stddev_samp(f3) * stddev_samp(f7)))) END AS r FROM clean
UNION ALL SELECT 'f3' AS feature_a, 'f8' AS feature_b, CASE WHEN stddev_samp(f3) > 0 AND stddev_samp(f8) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f3, f8) / (stddev_samp(f3) * stddev_samp(f8)))) END AS r FROM clean
UNION ALL SELECT 'f3' AS feature_a, 'f9' AS feature_b, CASE WHEN stddev_samp(f3) > 0 AND stddev_samp(f9) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f3, f9) / (stddev_samp(f3) * stddev_samp(f9)))) END AS r FROM clean
UNION ALL SELECT 'f3' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f3) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f3, f10) / (stddev_samp(f3) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f3' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f3) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f3, f11) / (stddev_samp(f3) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f4' AS feature_a, 'f5' AS feature_b, CASE WHEN stddev_samp(f4) > 0 AND stddev_samp(f5) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f4, f5) / (stddev_samp(f4) * stddev_samp(f5)))) END AS r FROM clean
UNION ALL SELECT 'f4' AS feature_a, 'f6' AS feature_b, CASE WHEN stddev_samp(f4) > 0 AND stddev_samp(f6) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f4, f6) / (stddev_samp(f4) * stddev_samp(f6)))) END AS r FROM clean
UNION ALL SELECT 'f4' AS feature_a, 'f7' AS feature_b, CASE WHEN stddev_samp(f4) > 0 AND stddev_samp(f7) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f4, f7) / (stddev_samp(f4) * stddev_samp(f7)))) END AS r FROM clean
UNION ALL SELECT 'f4' AS feature_a, 'f8' AS feature_b, CASE WHEN stddev_samp(f4) > 0 AND stddev_samp(f8) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f4, f8) / (stddev_samp(f4) * stddev_samp(f8)))) END AS r FROM clean
UNION ALL SELECT 'f4' AS feature_a, 'f9' AS feature_b, CASE WHEN stddev_samp(f4) > 0 AND stddev_samp(f9) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f4, f9) / (stddev_samp(f4) * stddev_samp(f9)))) END AS r FROM clean
UNION ALL SELECT 'f4' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f4) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f4, f10) / (stddev_samp(f4) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f4' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f4) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f4, f11) / (stddev_samp(f4) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f5' AS feature_a, 'f6' AS feature_b, CASE WHEN stddev_samp(f5) > 0 AND stddev_samp(f6) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f5, f6) / (stddev_samp(f5) * stddev_samp(f6)))) END AS r FROM clean
UNION ALL SELECT 'f5' AS feature_a, 'f7' AS feature_b, CASE WHEN stddev_samp(f5) > 0 AND stddev_samp(f7) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f5, f7) / (stddev_samp(f5) * stddev_samp(f7)))) END AS r FROM clean
UNION ALL SELECT 'f5' AS feature_a, 'f8' AS feature_b, CASE WHEN stddev_samp(f5) > 0 AND stddev_samp(f8) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f5, f8) / (stddev_samp(f5) * stddev_samp(f8)))) END AS r FROM clean
UNION ALL SELECT 'f5' AS feature_a, 'f9' AS feature_b, CASE WHEN stddev_samp(f5) > 0 AND stddev_samp(f9) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f5, f9) / (stddev_samp(f5) * stddev_samp(f9)))) END AS r FROM clean
UNION ALL SELECT 'f5' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f5) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f5, f10) / (stddev_samp(f5) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f5' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f5) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f5, f11) / (stddev_samp(f5) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f6' AS feature_a, 'f7' AS feature_b, CASE WHEN stddev_samp(f6) > 0 AND stddev_samp(f7) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f6, f7) / (stddev_samp(f6) * stddev_samp(f7)))) END AS r FROM clean
UNION ALL SELECT 'f6' AS feature_a, 'f8' AS feature_b, CASE WHEN stddev_samp(f6) > 0 AND stddev_samp(f8) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f6, f8) / (stddev_samp(f6) * stddev_samp(f8)))) END AS r FROM clean
UNION ALL SELECT 'f6' AS feature_a, 'f9' AS feature_b, CASE WHEN stddev_samp(f6) > 0 AND stddev_samp(f9) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f6, f9) / (stddev_samp(f6) * stddev_samp(f9)))) END AS r FROM clean
UNION ALL SELECT 'f6' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f6) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f6, f10) / (stddev_samp(f6) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f6' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f6) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f6, f11) / (stddev_samp(f6) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f7' AS feature_a, 'f8' AS feature_b, CASE WHEN stddev_samp(f7) > 0 AND stddev_samp(f8) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f7, f8) / (stddev_samp(f7) * stddev_samp(f8)))) END AS r FROM clean
UNION ALL SELECT 'f7' AS feature_a, 'f9' AS feature_b, CASE WHEN stddev_samp(f7) > 0 AND stddev_samp(f9) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f7, f9) / (stddev_samp(f7) * stddev_samp(f9)))) END AS r FROM clean
UNION ALL SELECT 'f7' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f7) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f7, f10) / (stddev_samp(f7) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f7' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f7) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f7, f11) / (stddev_samp(f7) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f8' AS feature_a, 'f9' AS feature_b, CASE WHEN stddev_samp(f8) > 0 AND stddev_samp(f9) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f8, f9) / (stddev_samp(f8) * stddev_samp(f9)))) END AS r FROM clean
UNION ALL SELECT 'f8' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f8) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f8, f10) / (stddev_samp(f8) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f8' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f8) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f8, f11) / (stddev_samp(f8) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f9' AS feature_a, 'f10' AS feature_b, CASE WHEN stddev_samp(f9) > 0 AND stddev_samp(f10) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f9, f10) / (stddev_samp(f9) * stddev_samp(f10)))) END AS r FROM clean
UNION ALL SELECT 'f9' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f9) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f9, f11) / (stddev_samp(f9) * stddev_samp(f11)))) END AS r FROM clean
UNION ALL SELECT 'f10' AS feature_a, 'f11' AS feature_b, CASE WHEN stddev_samp(f10) > 0 AND stddev_samp(f11) > 0 THEN greatest(-1e0, least(1e0, covar_samp(f10, f11) / (stddev_samp(f10) * stddev_samp(f11)))) END AS r FROM clean)
SELECT feature_a, feature_b, r, abs(r) >= 0.5 AS strong FROM pairs
