WITH @CLEAN@, @ALIGNED@,
r AS (SELECT score AS tau, row_number() OVER (ORDER BY score DESC, unit_id) AS rank
      FROM aligned WHERE model = 'xlearner_v2'),
g AS (SELECT scenario_id, budget, cost_per_unit, value_per_outcome, CAST(floor(budget / cost_per_unit) AS BIGINT) AS k FROM budget_grid),
i AS (SELECT g.scenario_id, coalesce(CAST(sum(CAST(r.tau AS DECIMAL(38,18))) AS DOUBLE), 0e0) AS incremental FROM g LEFT JOIN r ON r.rank <= g.k GROUP BY g.scenario_id)
SELECT g.scenario_id, g.budget, g.cost_per_unit, g.value_per_outcome, g.k AS n_targeted,
       g.value_per_outcome * i.incremental AS total_value, g.k * g.cost_per_unit AS total_cost,
       CASE WHEN g.k > 0 THEN (g.value_per_outcome * i.incremental - g.k * g.cost_per_unit) / (g.k * g.cost_per_unit) END AS roi
FROM g JOIN i USING (scenario_id)
