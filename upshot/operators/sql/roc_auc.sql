WITH @CLEAN@, @ALIGNED@,
pairs AS (SELECT model, score, count(*) FILTER (WHERE visit = 1) AS p, count(*) FILTER (WHERE visit = 0) AS q
          FROM aligned GROUP BY model, score),
acc AS (SELECT model, p, q,
               coalesce(sum(q) OVER (PARTITION BY model ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS q_below
        FROM pairs)
SELECT model, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(q) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (q_below + q / 2e0)) / (sum(p)::DOUBLE * sum(q)) END AS auc
FROM acc GROUP BY model
