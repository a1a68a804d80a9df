WITH @CLEAN@,
u AS (SELECT unit_id, treatment, visit,
             CAST(concat('0x', substr(md5(concat('split42:', CAST(unit_id AS VARCHAR))), 1, 13)) AS BIGINT) / 4503599627370496e0 AS u
      FROM clean),
s AS (SELECT treatment, visit, count(*) AS ns FROM u GROUP BY treatment, visit),
tot AS (SELECT sum(ns) AS n, CAST(ceil(0.2e0 * sum(ns)) AS BIGINT) AS n_test FROM s),
tot2 AS (SELECT n, n_test, CAST(ceil(0.1e0 / (1e0 - 0.2e0) * (n - n_test)) AS BIGINT) AS n_val FROM tot),
qt0 AS (SELECT s.*, tot2.n, tot2.n_test, tot2.n_val,
               (tot2.n_test * s.ns) // tot2.n AS base_t, (tot2.n_test * s.ns) % tot2.n AS rem_t FROM s, tot2),
qt1 AS (SELECT *, row_number() OVER (ORDER BY rem_t DESC, treatment, visit) AS ord_t,
               n_test - sum(base_t) OVER () AS left_t FROM qt0),
qt AS (SELECT *, base_t + CASE WHEN ord_t <= left_t THEN 1 ELSE 0 END AS q_test FROM qt1),
qv0 AS (SELECT *, ns - q_test AS rest, (n_val * (ns - q_test)) // (n - n_test) AS base_v,
               (n_val * (ns - q_test)) % (n - n_test) AS rem_v FROM qt),
qv1 AS (SELECT *, row_number() OVER (ORDER BY rem_v DESC, treatment, visit) AS ord_v,
               n_val - sum(base_v) OVER () AS left_v FROM qv0),
q AS (SELECT treatment, visit, q_test, base_v + CASE WHEN ord_v <= left_v THEN 1 ELSE 0 END AS q_val FROM qv1),
r AS (SELECT u.unit_id, u.treatment, u.visit,
             row_number() OVER (PARTITION BY u.treatment, u.visit ORDER BY u.u, u.unit_id) AS rk FROM u)
SELECT r.unit_id,
       CASE WHEN r.rk <= q.q_test THEN 'test' WHEN r.rk <= q.q_test + q.q_val THEN 'val' ELSE 'train' END AS split,
       r.treatment, r.visit
FROM r JOIN q ON q.treatment = r.treatment AND q.visit = r.visit
