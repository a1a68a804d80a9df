WITH @CLEAN@, @ALIGNED@,
r AS (SELECT model, unit_id, treatment, visit,
             row_number() OVER (PARTITION BY model ORDER BY score DESC, unit_id) AS rk FROM aligned),
s AS (SELECT model, count(*) AS n, count(*) // 100 AS m FROM aligned GROUP BY model),
per_bin AS (SELECT r.model, CAST(ceil(r.rk::DOUBLE / s.m) AS INTEGER) AS bin,
                   count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0,
                   sum(visit) FILTER (WHERE treatment = 1) AS y1, sum(visit) FILTER (WHERE treatment = 0) AS y0
            FROM r JOIN s USING (model) WHERE s.m > 0 AND r.rk <= s.m * 100 GROUP BY ALL),
grid AS (SELECT model, n, m, unnest(range(0, 101)) AS bin FROM s),
cum AS (SELECT g.model, g.bin, g.n, g.m,
               sum(coalesce(p.n1, 0)) OVER w AS c1, sum(coalesce(p.n0, 0)) OVER w AS c0,
               sum(coalesce(p.y1, 0)) OVER w AS cy1, sum(coalesce(p.y0, 0)) OVER w AS cy0
        FROM grid g LEFT JOIN per_bin p ON p.model = g.model AND p.bin = g.bin
        WINDOW w AS (PARTITION BY g.model ORDER BY g.bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
curve AS (SELECT model, CAST(bin AS INTEGER) AS bin, n, m, (bin * m)::DOUBLE / n AS proportion,
                 CASE WHEN c1 > 0 AND c0 > 0 THEN (cy1::DOUBLE / c1 - cy0::DOUBLE / c0) * c1 ELSE 0e0 END AS gain
          FROM cum)
, area AS (SELECT c.model, max(c.n) AS n,
  coalesce(max(c.m)::DOUBLE / max(c.n) * sum(c.gain - f.gain * c.bin / 100e0), 0e0) AS auuc
  FROM curve c JOIN (SELECT model, gain FROM curve WHERE bin = 100) f USING (model) GROUP BY c.model)
SELECT model, CAST(n AS BIGINT) AS n, auuc FROM area
