WITH @CLEAN@,
shifts AS (SELECT CASE WHEN min(f1) <= 0 THEN abs(min(f1)) + 1 ELSE 0e0 END AS c_f1, CASE WHEN min(f3) <= 0 THEN abs(min(f3)) + 1 ELSE 0e0 END AS c_f3, CASE WHEN min(f4) <= 0 THEN abs(min(f4)) + 1 ELSE 0e0 END AS c_f4, CASE WHEN min(f5) <= 0 THEN abs(min(f5)) + 1 ELSE 0e0 END AS c_f5, CASE WHEN min(f7) <= 0 THEN abs(min(f7)) + 1 ELSE 0e0 END AS c_f7, CASE WHEN min(f8) <= 0 THEN abs(min(f8)) + 1 ELSE 0e0 END AS c_f8, CASE WHEN min(f9) <= 0 THEN abs(min(f9)) + 1 ELSE 0e0 END AS c_f9, CASE WHEN min(f10) <= 0 THEN abs(min(f10)) + 1 ELSE 0e0 END AS c_f10, CASE WHEN min(f11) <= 0 THEN abs(min(f11)) + 1 ELSE 0e0 END AS c_f11 FROM clean),
transformed AS (SELECT unit_id, f0, CASE WHEN 1 + f1 + c_f1 > 0 THEN ln(1 + f1 + c_f1) ELSE NULL END AS f1, f2, CASE WHEN 1 + f3 + c_f3 > 0 THEN ln(1 + f3 + c_f3) ELSE NULL END AS f3, CASE WHEN 1 + f4 + c_f4 > 0 THEN ln(1 + f4 + c_f4) ELSE NULL END AS f4, CASE WHEN 1 + f5 + c_f5 > 0 THEN ln(1 + f5 + c_f5) ELSE NULL END AS f5, f6, CASE WHEN 1 + f7 + c_f7 > 0 THEN ln(1 + f7 + c_f7) ELSE NULL END AS f7, CASE WHEN 1 + f8 + c_f8 > 0 THEN ln(1 + f8 + c_f8) ELSE NULL END AS f8, CASE WHEN 1 + f9 + c_f9 > 0 THEN ln(1 + f9 + c_f9) ELSE NULL END AS f9, CASE WHEN 1 + f10 + c_f10 > 0 THEN ln(1 + f10 + c_f10) ELSE NULL END AS f10, CASE WHEN 1 + f11 + c_f11 > 0 THEN ln(1 + f11 + c_f11) ELSE NULL END AS f11, treatment, visit, conversion FROM clean CROSS JOIN shifts),
long AS (SELECT unit_id, treatment, 'f0' AS feature, f0 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f1' AS feature, f1 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f2' AS feature, f2 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f3' AS feature, f3 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f4' AS feature, f4 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f5' AS feature, f5 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f6' AS feature, f6 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f7' AS feature, f7 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f8' AS feature, f8 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f9' AS feature, f9 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f10' AS feature, f10 AS value FROM transformed
UNION ALL SELECT unit_id, treatment, 'f11' AS feature, f11 AS value FROM transformed),
s AS (SELECT feature, treatment, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
             min(value) AS min, max(value) AS max,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM long WHERE value IS NOT NULL GROUP BY feature, treatment)
SELECT feature, CAST(treatment AS INTEGER) AS treatment, CAST(n AS BIGINT) AS n, mean, stddev, min, q1, median, q3, max FROM s
