WITH @CLEAN@, @ALIGNED@,
r AS (SELECT score AS tau, row_number() OVER (ORDER BY score DESC, unit_id) AS rank
      FROM aligned WHERE model = 'xlearner_v2'),
k AS (SELECT CAST(floor(10000e0 / 0.18e0) AS BIGINT) AS k),
v AS (SELECT 1e0 * coalesce(CAST(sum(CAST(tau AS DECIMAL(38,18))) AS DOUBLE), 0e0) AS total_value FROM r, k WHERE rank <= k.k)
SELECT 'cate' AS strategy, k.k AS n_targeted, v.total_value, k.k * 0.18e0 AS total_cost,
       CASE WHEN k.k > 0 THEN (v.total_value - k.k * 0.18e0) / (k.k * 0.18e0) END AS roi
FROM k, v
