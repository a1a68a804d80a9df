-- Difference of visit rates among the top units of each strategy, at every budget and cost.
WITH @CLEAN@, @ALIGNED@,
pop AS (SELECT unit_id, score AS tau, treatment, visit FROM aligned WHERE model = 'xlearner_v2'),
long AS (
  SELECT 'cate' AS strategy, unit_id, treatment, visit, tau AS s FROM pop
  UNION ALL SELECT 'random', unit_id, treatment, visit, CAST(concat('0x', substr(md5(concat('random:', CAST(unit_id AS VARCHAR))), 1, 13)) AS BIGINT) / 4503599627370496e0 FROM pop
  UNION ALL SELECT 'response', p.unit_id, p.treatment, p.visit, r.score FROM pop p LEFT JOIN (SELECT * FROM aligned WHERE model = 'resp_gbt_v3') r USING (unit_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY strategy ORDER BY s DESC NULLS LAST, unit_id) AS rank FROM long),
scen AS (SELECT DISTINCT budget, cost_per_unit, least(CAST(floor(budget / cost_per_unit) AS BIGINT), (SELECT count(*) FROM pop)) AS k FROM budget_grid),
rates AS (
  SELECT g.strategy, budget, cost_per_unit, k,
         avg(visit) FILTER (WHERE treatment = 1) AS treated_rate, avg(visit) FILTER (WHERE treatment = 0) AS control_rate
  FROM scen CROSS JOIN (SELECT unnest(['random', 'response', 'cate']) AS strategy) g LEFT JOIN ranked r ON r.strategy = g.strategy AND rank <= k GROUP BY ALL
)
SELECT strategy, budget, cost_per_unit, k AS n_targeted, treated_rate, control_rate, (treated_rate - control_rate) * k AS incremental, k * cost_per_unit AS total_cost,
       CASE WHEN (treated_rate - control_rate) * k > 0 THEN k * cost_per_unit / ((treated_rate - control_rate) * k) END AS break_even_value
FROM rates
