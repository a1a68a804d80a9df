WITH @CLEAN@, @ALIGNED@,
r AS (SELECT unit_id, score AS tau, row_number() OVER (ORDER BY score DESC, unit_id) AS rank
      FROM aligned WHERE model = 'xlearner_v2')
SELECT unit_id, CAST(rank AS BIGINT) AS rank, tau FROM r WHERE rank <= floor(10000e0 / 0.18e0)
