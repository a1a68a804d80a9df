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
bounds AS (SELECT feature, min(value) AS fmin, max(value) AS fmax FROM long GROUP BY feature),
binned AS (SELECT l.feature, l.treatment,
                  CASE WHEN b.fmax = b.fmin THEN 1
                       ELSE least(50, CAST(floor((l.value - b.fmin) / ((b.fmax - b.fmin) / 50e0)) AS INTEGER) + 1) END AS bin
           FROM long l JOIN bounds b USING (feature) WHERE l.value IS NOT NULL),
counts AS (SELECT feature, treatment, bin, count(*) AS n FROM binned GROUP BY ALL),
arms AS (SELECT treatment, count(*) AS arm_n FROM clean GROUP BY treatment),
grid AS (SELECT feature, fmin, fmax, t.treatment, b.bin FROM bounds,
         (VALUES (0), (1)) t(treatment), (SELECT unnest(range(1, 51)) AS bin) b)
SELECT g.feature, CAST(g.treatment AS INTEGER) AS treatment, CAST(g.bin AS INTEGER) AS bin,
       g.fmin + (g.bin - 1) * ((g.fmax - g.fmin) / 50e0) AS lo,
       CASE WHEN g.bin = 50 THEN g.fmax ELSE g.fmin + g.bin * ((g.fmax - g.fmin) / 50e0) END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0)::DOUBLE / a.arm_n AS share
FROM grid g LEFT JOIN counts c USING (feature, treatment, bin) LEFT JOIN arms a ON a.treatment = g.treatment
