WITH @CLEAN@, @ALIGNED@,
pop AS (SELECT unit_id, score AS tau FROM aligned WHERE model = 'xlearner_v2'),
resp AS (SELECT unit_id, score AS p FROM aligned WHERE model = 'resp_gbt_v3'),
stacked AS (
  SELECT 'random' AS strategy, unit_id, tau,
         CAST(concat('0x', substr(md5(concat('random:', CAST(unit_id AS VARCHAR))), 1, 13)) AS BIGINT) / 4503599627370496e0 AS sel
  FROM pop
  UNION ALL SELECT 'response', pop.unit_id, tau, resp.p FROM pop LEFT JOIN resp USING (unit_id)
  UNION ALL SELECT 'cate', unit_id, tau, tau FROM pop),
r AS (SELECT strategy, tau, row_number() OVER (PARTITION BY strategy ORDER BY sel DESC NULLS LAST, unit_id) AS rank FROM stacked),
k AS (SELECT CAST(floor(10000e0 / 0.18e0) AS BIGINT) AS k),
names(strategy) AS (VALUES ('random'), ('response'), ('cate')),
v AS (SELECT n.strategy, 1e0 * coalesce(CAST(sum(CAST(r.tau AS DECIMAL(38,18))) AS DOUBLE), 0e0) AS total_value
      FROM names n LEFT JOIN r ON r.strategy = n.strategy AND r.rank <= (SELECT k FROM k) GROUP BY n.strategy),
o AS (SELECT v.strategy, k.k AS n_targeted, v.total_value, k.k * 0.18e0 AS total_cost,
             CASE WHEN k.k > 0 THEN (v.total_value - k.k * 0.18e0) / (k.k * 0.18e0) END AS roi FROM v, k)
SELECT CAST(row_number() OVER (ORDER BY roi DESC NULLS LAST, strategy) AS INTEGER) AS rank, * FROM o
