WITH @CLEAN@, @ALIGNED@,
r AS (SELECT score AS tau, row_number() OVER (ORDER BY score DESC, unit_id) AS rank
      FROM aligned WHERE model = 'xlearner_v2'),
g AS (SELECT DISTINCT budget, cost_per_unit, CAST(floor(budget / cost_per_unit) AS BIGINT) AS k FROM budget_grid)
SELECT g.budget, g.cost_per_unit, g.k AS n_targeted, coalesce(CAST(sum(CAST(r.tau AS DECIMAL(38,18))) AS DOUBLE), 0e0) AS incremental,
       g.k * g.cost_per_unit AS total_cost,
       CASE WHEN coalesce(CAST(sum(CAST(r.tau AS DECIMAL(38,18))) AS DOUBLE), 0e0) > 0 THEN g.k * g.cost_per_unit / CAST(sum(CAST(r.tau AS DECIMAL(38,18))) AS DOUBLE) END AS break_even_value
FROM g LEFT JOIN r ON r.rank <= g.k
GROUP BY g.budget, g.cost_per_unit, g.k
