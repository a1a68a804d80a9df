WITH @CLEAN@
SELECT 'f1' AS feature, min(f1) AS min_value, CASE WHEN min(f1) <= 0 THEN abs(min(f1)) + 1 ELSE 0e0 END AS shift FROM clean
UNION ALL SELECT 'f3' AS feature, min(f3) AS min_value, CASE WHEN min(f3) <= 0 THEN abs(min(f3)) + 1 ELSE 0e0 END AS shift FROM clean
UNION ALL SELECT 'f4' AS feature, min(f4) AS min_value, CASE WHEN min(f4) <= 0 THEN abs(min(f4)) + 1 ELSE 0e0 END AS shift FROM clean
UNION ALL SELECT 'f5' AS feature, min(f5) AS min_value, CASE WHEN min(f5) <= 0 THEN abs(min(f5)) + 1 ELSE 0e0 END AS shift FROM clean
UNION ALL SELECT 'f7' AS feature, min(f7) AS min_value, CASE WHEN min(f7) <= 0 THEN abs(min(f7)) + 1 ELSE 0e0 END AS shift FROM clean
UNION ALL SELECT 'f8' AS feature, min(f8) AS min_value, CASE WHEN min(f8) <= 0 THEN abs(min(f8)) + 1 ELSE 0e0 END AS shift FROM clean
UNION ALL SELECT 'f9' AS feature, min(f9) AS min_value, CASE WHEN min(f9) <= 0 THEN abs(min(f9)) + 1 ELSE 0e0 END AS shift FROM clean
UNION ALL SELECT 'f10' AS feature, min(f10) AS min_value, CASE WHEN min(f10) <= 0 THEN abs(min(f10)) + 1 ELSE 0e0 END AS shift FROM clean
UNION ALL SELECT 'f11' AS feature, min(f11) AS min_value, CASE WHEN min(f11) <= 0 THEN abs(min(f11)) + 1 ELSE 0e0 END AS shift FROM clean
