-- Rank correlation of superseded and current scores; equal scores share their mean rank.
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY unit_id, model ORDER BY scored_at DESC) AS r FROM unit_scores
), pairs AS (
  SELECT n.model, n.score AS new, o.score AS old FROM placed n JOIN placed o ON n.unit_id = o.unit_id AND n.model = o.model AND n.r = 1 AND o.r = 2
), ranks AS (
  SELECT model,
         rank() OVER (PARTITION BY model ORDER BY new) + (count(*) OVER (PARTITION BY model, new) - 1) / 2e0 AS a,
         rank() OVER (PARTITION BY model ORDER BY old) + (count(*) OVER (PARTITION BY model, old) - 1) / 2e0 AS b
  FROM pairs WHERE new IS NOT NULL AND NOT isnan(new) AND old IS NOT NULL AND NOT isnan(old)
), compared AS (
  SELECT model, count(*) AS n_compared, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r FROM ranks GROUP BY model
)
SELECT m.model, coalesce(p.n, 0) AS n_rescored, coalesce(n_compared, 0) AS n_compared, r AS rank_correlation
FROM (SELECT DISTINCT model FROM unit_scores) m LEFT JOIN (SELECT model, count(*) AS n FROM pairs GROUP BY model) p USING (model) LEFT JOIN compared USING (model)
