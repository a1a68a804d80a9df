-- The longest prefix of all tests' units by value per cost that 1,000 pays for.
WITH @CLEAN@, @ALIGNED@,
units AS (
  SELECT unit_id, test_id, t.cost_per_unit AS cost, t.value_per_outcome * score / t.cost_per_unit AS value_per_cost
  FROM aligned JOIN tests t USING (test_id) WHERE model = 'xlearner_v2' AND t.value_per_outcome IS NOT NULL AND t.cost_per_unit > 0
), ranked AS (
  SELECT unit_id, test_id, row_number() OVER w AS rank, value_per_cost, sum(cost) OVER w AS running_cost
  FROM units WINDOW w AS (ORDER BY value_per_cost DESC, unit_id ROWS UNBOUNDED PRECEDING)
)
SELECT * FROM ranked WHERE running_cost <= 1000 + 1e-6
