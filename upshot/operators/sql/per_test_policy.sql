WITH @CLEAN@, @ALIGNED@,
pop AS (SELECT unit_id, test_id, score AS tau FROM aligned WHERE model = 'xlearner_v2'),
r AS (SELECT test_id, tau, row_number() OVER (PARTITION BY test_id ORDER BY tau DESC, unit_id) AS rank FROM pop),
t AS (SELECT test_id, value_per_outcome, cost_per_unit, CAST(floor(budget / cost_per_unit) AS BIGINT) AS k FROM tests),
i AS (SELECT t.test_id, coalesce(CAST(sum(CAST(r.tau AS DECIMAL(38,18))) AS DOUBLE), 0e0) AS incremental FROM t LEFT JOIN r ON r.test_id = t.test_id AND r.rank <= t.k GROUP BY t.test_id),
a AS (SELECT test_id, count(*) AS n FROM pop GROUP BY test_id)
SELECT t.test_id, CAST(coalesce(a.n, 0) AS BIGINT) AS n_available, t.k AS n_targeted, i.incremental,
       t.value_per_outcome * i.incremental AS total_value, t.k * t.cost_per_unit AS total_cost,
       CASE WHEN t.value_per_outcome IS NOT NULL AND t.k > 0
            THEN (t.value_per_outcome * i.incremental - t.k * t.cost_per_unit) / (t.k * t.cost_per_unit) END AS roi
FROM t JOIN i USING (test_id) LEFT JOIN a USING (test_id)
