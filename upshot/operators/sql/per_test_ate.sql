WITH @CLEAN@,
a AS (SELECT test_id, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0,
             avg(visit) FILTER (WHERE treatment = 1) AS r1, avg(visit) FILTER (WHERE treatment = 0) AS r0
      FROM clean GROUP BY test_id)
SELECT t.test_id, CAST(coalesce(a.n1, 0) AS BIGINT) AS n_treated, CAST(coalesce(a.n0, 0) AS BIGINT) AS n_control,
       CASE WHEN coalesce(a.n1, 0) + coalesce(a.n0, 0) = 0 THEN NULL
            ELSE coalesce(a.n1, 0)::DOUBLE / (coalesce(a.n1, 0) + coalesce(a.n0, 0)) END AS observed_share,
       t.planned_treated_share, a.r1 - a.r0 AS ate
FROM tests t LEFT JOIN a ON a.test_id = t.test_id
