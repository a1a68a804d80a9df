WITH @CLEAN@, @ALIGNED@,
per AS (SELECT model, score AS threshold, count(*) FILTER (WHERE visit = 1) AS p, count(*) FILTER (WHERE visit = 0) AS q
        FROM aligned GROUP BY model, score),
tot AS (SELECT model, sum(p) AS P, sum(q) AS N FROM per GROUP BY model),
cum AS (SELECT model, threshold,
               row_number() OVER (PARTITION BY model ORDER BY threshold DESC) AS point,
               sum(p) OVER (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp,
               sum(q) OVER (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cq
        FROM per)
SELECT c.model, CAST(c.point AS INTEGER) AS point, c.threshold,
       CASE WHEN t.N > 0 THEN c.cq::DOUBLE / t.N END AS fpr, CASE WHEN t.P > 0 THEN c.cp::DOUBLE / t.P END AS tpr
FROM cum c JOIN tot t USING (model)
UNION ALL
SELECT model, 0, NULL, CASE WHEN N > 0 THEN 0e0 END, CASE WHEN P > 0 THEN 0e0 END FROM tot
