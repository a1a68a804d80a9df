WITH @CLEAN@,
long AS (SELECT unit_id, treatment, 'f0' AS feature, f0 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f1' AS feature, f1 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f2' AS feature, f2 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f3' AS feature, f3 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f4' AS feature, f4 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f5' AS feature, f5 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f6' AS feature, f6 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f7' AS feature, f7 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f8' AS feature, f8 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f9' AS feature, f9 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f10' AS feature, f10 AS value FROM clean
UNION ALL SELECT unit_id, treatment, 'f11' AS feature, f11 AS value FROM clean),
s AS (SELECT feature, treatment, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
             min(value) AS min, max(value) AS max,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM long WHERE value IS NOT NULL GROUP BY feature, treatment)
SELECT feature, CAST(treatment AS INTEGER) AS treatment, CAST(n AS BIGINT) AS n, mean, stddev, min, q1, median, q3, max FROM s
