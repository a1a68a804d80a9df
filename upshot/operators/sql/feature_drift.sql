-- Largest gap between the distribution functions of early and late units.
WITH @CLEAN@,
spans AS (SELECT test_id, min(epoch_us(exposed_at)) AS a, max(epoch_us(exposed_at)) AS b FROM clean GROUP BY test_id),
halves AS (
  SELECT c.*, 2 * ((epoch_us(exposed_at) - a) // 604800000000) > (b - a) // 604800000000 AS late FROM clean c JOIN spans USING (test_id)
),
long AS (
  UNPIVOT (SELECT test_id, late, f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11 FROM halves)
  ON f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11 INTO NAME feature VALUE v
),
sizes AS (SELECT test_id, feature, count(*) FILTER (WHERE NOT late) AS n_early, count(*) FILTER (WHERE late) AS n_late FROM long GROUP BY ALL),
reached AS (
  SELECT test_id, feature, count(*) FILTER (WHERE NOT late) OVER w AS e, count(*) FILTER (WHERE late) OVER w AS l
  FROM long WINDOW w AS (PARTITION BY test_id, feature ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT test_id, feature, n_early, n_late, CASE WHEN n_late > 0 THEN max(abs(e::DOUBLE / n_early - l::DOUBLE / n_late)) END AS shift
FROM reached JOIN sizes USING (test_id, feature) GROUP BY test_id, feature, n_early, n_late
